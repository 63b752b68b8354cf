"""Jobs over embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grimoire.operators.vectors import nearest_vectors
from grimoire.plans.tables import table_path


def embedding_neighbours(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Batch job: the ``k`` nearest other embeddings of each one, for lists of related items."""
    return nearest_vectors(spark.read.parquet(table_path(folder, "embeddings")), k)
