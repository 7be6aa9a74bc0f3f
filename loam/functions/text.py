"""String column functions: cleaning, case, ids and the three tokenizers.

Each function maps Columns to a Column built only from Spark's built-in
expressions, so it runs inside whole-stage code generation on executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Control characters and the space (U+0000 to U+0020), stripped from both ends.
EDGE_BLANKS = r"^[\x00-\x20]+|[\x00-\x20]+\z"
# Separators of the whitespace tokenizer: space, tab, line feed, carriage return, form feed.
WHITESPACE_RUN = r"[ \t\n\r\f]+"
# Separators of the word tokenizer: any run outside ASCII letters, digits and underscore.
NON_WORD_RUN = r"[^A-Za-z0-9_]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c) -> Column:
    """Remove characters U+0000 to U+0020 from both ends.

    Spark's ``trim`` removes only the space character, which would leave tabs
    and line breaks at the edges.
    """
    return F.regexp_replace(_col(c), EDGE_BLANKS, "")


def clean_string(c) -> Column:
    """Normalized key: stripped, lower-cased, each char outside a-z0-9 -> '_' (runs kept)."""
    return F.regexp_replace(F.lower(strip_blanks(c)), "[^a-z0-9]", "_")


def unique_id(id_col, ts_col) -> Column:
    """Id, a dash, then the time text without '-', ':' and ' '. NULL time gives NULL."""
    return F.concat(_col(id_col).cast("string"), F.lit("-"), F.translate(_col(ts_col), "-: ", ""))


def title_case(c) -> Column:
    """First letter of each space-separated word upper case, the rest lower case."""
    return F.initcap(_col(c))


def upper_case(c) -> Column:
    """Upper case with full Unicode rules (ß becomes SS)."""
    return F.upper(_col(c))


def whitespace_tokens(c) -> Column:
    """Case-preserving tokens split on runs of ASCII whitespace; no empty tokens."""
    return F.filter(F.split(_col(c), WHITESPACE_RUN, -1), lambda t: t != F.lit(""))


def word_tokens(c) -> Column:
    """Lower-cased tokens of ASCII letters, digits and underscore ('Café' gives 'caf')."""
    return F.filter(F.split(F.lower(_col(c)), NON_WORD_RUN, -1), lambda t: t != F.lit(""))


def space_tokens(c) -> Column:
    """Upper-cased tokens split on each single space.

    Leading and inner empty tokens are kept and trailing ones dropped, so
    ``' a  b  '`` gives ``'', 'A', '', 'B'``; a value of only spaces gives no
    token, while tabs stay inside tokens.
    """
    body = F.regexp_replace(F.upper(_col(c)), r" +\z", "")
    return F.when(body == F.lit(""), F.array().cast("array<string>")).otherwise(F.split(body, " ", -1))


def contains_ignore_case(c, keyword: str) -> Column:
    """Substring test after Unicode lower-casing of both sides."""
    return F.lower(_col(c)).contains(F.lower(F.lit(keyword)))
