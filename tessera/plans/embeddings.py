"""Similarity search over stored embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.nearest import nearest_neighbours
from ..sources.tables import load_table


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most similar vectors for each vector of the embeddings table, as the basis
    for search and recommendations."""
    embeddings = load_table(spark, data_dir, "embeddings")
    return (nearest_neighbours(spark, embeddings, "vec_id", "embedding", k=10)
            .withColumnsRenamed({"id": "vec_id", "neighbour": "neighbor_id"}))
