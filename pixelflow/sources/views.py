"""Opening the stored tables to ad-hoc Spark SQL."""

from __future__ import annotations

from pyspark.sql import SparkSession

from pixelflow.sources.store import SCHEMAS, Store


def register_views(spark: SparkSession, root: str) -> list[str]:
    """Register every stored table, those of streams included, as a temporary view of its present rows; returns the names."""
    store = Store(spark, root)
    names = [table for table in SCHEMAS if store.version(table) is not None]
    for table in names:
        store.read(table).createOrReplaceTempView(table)
    return names
