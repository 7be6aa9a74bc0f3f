"""Prepare a document corpus for training, stage by stage.

Each stage works on all documents that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loam.llm.byte_bpe import encode_corpus
from loam.llm.corpus import read_table, written
from loam.llm.decontaminate import keep_uncontaminated
from loam.llm.language_id import keep_identified
from loam.llm.personal_data import sanitise_documents
from loam.llm.simhash import keep_one_of_each_group

STAGES = [
    ("identify language", keep_identified),
    ("drop near-duplicates", keep_one_of_each_group),
    ("drop benchmark passages", keep_uncontaminated),
    ("sanitise personal data", sanitise_documents),
    ("encode as tokens", encode_corpus),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokenised documents of a folder, each stage written to the shared folder before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
