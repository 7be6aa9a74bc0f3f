"""JSON and map column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def merge_maps(left, right) -> Column:
    """Shallow merge of two maps in which the right side wins on shared keys.

    Keys of the left map that also occur on the right are removed first,
    since ``map_concat`` refuses duplicate keys.
    """
    r = _col(right)
    kept = F.map_filter(_col(left), lambda k, v: ~F.array_contains(F.map_keys(r), k))
    return F.map_concat(kept, r)


def rows_to_json(*cols) -> Column:
    """One JSON object per row; NULL fields are left out."""
    return F.to_json(F.struct(*cols) if cols else F.struct("*"))


def missing_keys(c, keys: list[str]) -> Column:
    """Required top-level keys absent from a JSON object (a key holding null is present).

    A value that is not a JSON object gives NULL.
    """
    present = F.json_object_keys(_col(c))
    missing = F.filter(F.array(*[F.lit(k) for k in keys]), lambda k: ~F.array_contains(present, k))
    return F.when(present.isNotNull(), missing)
