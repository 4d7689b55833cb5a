"""Session settings the jobs rely on, and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Runtime SQL settings every job needs.  JSON payloads may repeat a key; the
# browser's JSON.parse keeps the last value, so the variant parser must too.
REQUIRED_SQL_CONF = {
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def ensure_settings(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the payload parsers depend on."""
    for key, value in REQUIRED_SQL_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and job output.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir).  Only
    a local-mode session without one gets a fresh private folder, so nothing is
    ever written to a machine-local path on a cluster.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            base = current.rsplit("/", 1)[0]
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder every executor can reach"
            )
        base = tempfile.mkdtemp(prefix="pixelflow-")
        spark.conf.set("spark.checkpoint.dir", base)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(base, "rdd-checkpoints"))
    return base


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark).rstrip('/')}/pixelflow-runs/{label}-{uuid.uuid4().hex[:12]}"


class RunTables:
    """Tables that one run writes into its own new folder, and removes as soon as nothing reads them any more."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder, self.written = spark, folder, set()

    def keep(self, rows: DataFrame, name: str) -> DataFrame:
        """``rows`` as read back from a new table ``name``; fails if there is one."""
        rows.write.parquet(f"{self.folder}/{name}")
        self.written.add(name)
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def drop(self, *names: str) -> None:
        """Remove tables that this run wrote; other names are passed over."""
        for name in self.written.intersection(names):
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
            self.written.remove(name)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return it read from there.

    The rows are persisted while the checkpoint is written, so they are
    computed once rather than once for the count and again for the files.
    """
    shared_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()
