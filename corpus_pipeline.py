"""From raw documents to packed training sequences.

Documents of poor quality go, then those whose language is not recognized, then
all but one of each group of near-duplicates; the rest is packed into sequences.
Each stage's result is written and read again, so a lost executor costs at most
the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm.language import fit_language_of, identify_language
from tessera.llm.near_duplicates import drop_near_duplicates
from tessera.llm.packing import pack
from tessera.llm.quality_model import CUT_OFF, fit_quality, quality_score
from tessera.session import new_work_path
from tessera.sources.tables import load_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality ranking, learned from every label, puts at its cut-off or above."""
    model = fit_quality(docs, load_table(spark, sf_dir, "labels"), hold_out=False)
    return docs.where(quality_score("text", model) >= CUT_OFF)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is recognized with enough confidence."""
    found = identify_language(spark, "text", fit_language_of(docs))
    return docs.where(found["accepted"])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return drop_near_duplicates(spark, docs, words=5, percent=80)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of full training sequences, with their token ids."""
    return pack(spark, docs)


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_work_path(spark, f"pipeline-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
