"""Readers for dimension exports and the JSON event export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pixelflow import schemas
from pixelflow.session import cut_lineage


def read_export(spark: SparkSession, location: str, schema: T.StructType) -> DataFrame:
    """A dimension export with a ``file_pos`` order column, from a file or a folder of files.

    Parquet and JSON Lines exports are read in parallel and must carry their
    own ``file_pos``; a JSON line without one fails the read.  JSON array
    exports (the first character is '[') are numbered here: ``file_pos`` is
    the record's position across the files, file after file.  A malformed
    JSON file fails the read, so that no record is left out unseen.
    """
    if not location.endswith((".parquet", ".json")):
        file = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(location).select("path").first()
        if file is None or file.path.endswith(".parquet"):
            return spark.read.schema(schema).parquet(location)
    elif location.endswith(".parquet"):
        return spark.read.schema(schema).parquet(location)
    first = spark.read.text(location).where(F.trim(F.col("value")) != "").limit(1).collect()
    if first and first[0]["value"].lstrip().startswith("["):
        return _number_json_arrays(spark, location, schema)
    missing = F.raise_error(F.lit("a record of a JSON Lines export has no file_pos")).cast("bigint")
    return spark.read.schema(schema).option("mode", "FAILFAST").json(location).withColumn("file_pos", F.coalesce("file_pos", missing))


def _number_json_arrays(spark: SparkSession, location: str, schema: T.StructType) -> DataFrame:
    """Reads JSON array files and adds the position of each record as ``file_pos``.

    An array file has no line structure to split on, so each file is one task
    that must fit it in memory; a folder of files is read in parallel.  A record's
    position inside its file comes from ``monotonically_increasing_id``
    (records of a file are consecutive in its task).  The numbered rows are
    checkpointed so the per-file first id and count provably describe the
    same read; the per-file offsets form a table bounded by the file count
    and are broadcast back.
    """
    record = T.StructType([f for f in schema.fields if f.name != "file_pos"])
    rows = cut_lineage(
        spark.read.schema(record).option("multiLine", True).option("mode", "FAILFAST").json(location)
        .withColumn("_file", F.input_file_name())
        .withColumn("_id", F.monotonically_increasing_id())
    )
    files = rows.groupBy("_file").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    offsets = files.select(
        "_file", "_first",
        F.coalesce(
            F.sum("_rows").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    return rows.join(F.broadcast(offsets), "_file").select(
        *[F.col(f.name) for f in record.fields],
        (F.col("_offset") + F.col("_id") - F.col("_first")).cast("bigint").alias("file_pos"),
    )


def read_profiles(spark: SparkSession, location: str) -> DataFrame:
    return read_export(spark, location, schemas.CRM_PROFILES)


def read_contacts(spark: SparkSession, location: str) -> DataFrame:
    return read_export(spark, location, schemas.CONTACT_DETAILS)


def export_events_json(events: DataFrame, location: str) -> None:
    """Write events as JSON Lines with the payload nested as a JSON value, NULLs kept as null.

    ``location`` must not exist yet; an existing folder is never replaced.
    """
    out = events.withColumn("payload", F.try_parse_json(F.col("payload")))
    (
        out.write.mode("errorifexists")
        .option("ignoreNullFields", "false")
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
        .json(location)
    )


def read_events_json(spark: SparkSession, location: str) -> DataFrame:
    """Read an event export back; payload returns as JSON text."""
    schema = T.StructType([
        T.StructField("id", T.LongType()), T.StructField("event_type", T.StringType()),
        T.StructField("session_id", T.StringType()), T.StructField("user_id", T.StringType()),
        T.StructField("payload", T.VariantType()), T.StructField("created_at", T.TimestampNTZType()),
    ])
    df = spark.read.schema(schema).option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]").json(location)
    return df.withColumn("payload", F.to_json(F.col("payload")))
