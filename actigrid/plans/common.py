"""Table loading shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from actigrid.sources.tables import read_table


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of the study folder ``root``, schema-checked."""
    return read_table(spark, root, name)
