"""The stored tables, each a log of writes that readers see whole or not at all.

A write puts its rows into a new folder and then claims the next number of the
table's log with a small entry that names the folder.  Only one writer can claim
a number, so any mix of batch jobs and streams may write at once, and the loser
just takes the next number.  What a stopped job left behind is in no entry and is
never read.  Nothing is deleted or overwritten.

An entry appends to the table or replaces it: the table's rows are those of the
last replacing entry and all after it.  Raw events are numbered from 1 within
their write, and the entry says how many came before it, so ids are dense and
unique in the order of the log, whoever stopped halfway.

A writer that may repeat itself gives its name and a running number, the stream's
epoch for instance.  Each entry carries on the last number of every such writer, so
a repeated write is recognised from the newest entry alone and not stored twice.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pixelflow import schemas
from pixelflow.sources import fs

RAW, ENRICHED, CONTACTS, REJECTED = "raw_events", "enriched_events", "user_contact_enriched", "rejected_requests"
# Written by the streaming jobs.
PIXEL_REQUESTS, USER_LATEST = "pixel_requests", "user_latest_attributes"
EVENT_COUNTS, TIER_REVENUE = "event_counts_live", "tier_revenue_live"
ABANDONED = "abandoned_checkouts"
# Summaries that batch jobs add to.
DAILY_USERS = "daily_users"

SCHEMAS = {
    RAW: schemas.RAW_EVENTS,
    ENRICHED: schemas.ENRICHED_EVENTS,
    CONTACTS: schemas.USER_CONTACTS,
    REJECTED: schemas.REJECTED_REQUESTS,
    PIXEL_REQUESTS: schemas.PIXEL_REQUESTS,
    USER_LATEST: schemas.USER_LATEST,
    EVENT_COUNTS: schemas.EVENT_COUNTS,
    TIER_REVENUE: schemas.TIER_REVENUE,
    ABANDONED: schemas.ABANDONED,
    DAILY_USERS: schemas.DAILY_USERS,
}
#: Tables whose ids are counted within each write and shifted by what came before.
NUMBERED = {RAW}


class ConflictError(RuntimeError):
    """The table changed since the version that a replacing write was based on."""


@dataclass
class Store:
    """A folder holding the pipeline's stored tables."""

    spark: SparkSession
    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def empty(self, table: str) -> DataFrame:
        return self.spark.createDataFrame([], SCHEMAS[table])

    def ensure_tables(self) -> None:
        """Create the stored tables that do not exist yet; existing data stays as it is."""
        for table in (RAW, REJECTED, ENRICHED, CONTACTS):
            if self.version(table) is None:
                self.append(table, self.empty(table), "created", 0)

    # ------------------------------------------------------------ log

    def version(self, table: str) -> int | None:
        """Number of the table's newest write; None if there is no such table."""
        numbers = [int(name[:-5]) for name in fs.list_files(self.spark, f"{self.path(table)}/_log") if name.endswith(".json")]
        return max(numbers, default=None)

    def _entry_path(self, table: str, number: int) -> str:
        return f"{self.path(table)}/_log/{number:012d}.json"

    def entry(self, table: str, number: int | None = None) -> dict:
        """What a write recorded, by default the newest one; empty for a table that doesn't exist."""
        number = self.version(table) if number is None else number
        return json.loads(fs.read_text(self.spark, self._entry_path(table, number))) if number else {}

    def _claim(self, table: str, folder: str, stats: dict, replaces: bool, writer: str | None, turn: int, based_on: int | None) -> dict:
        highest = stats.get("max_id") or 0
        while True:
            last = self.entry(table)
            number = last.get("number", 0) + 1
            if writer and last.get("writers", {}).get(writer, [-1])[0] >= turn:
                return self.entry(table, last["writers"][writer][1])
            if based_on is not None and based_on != number - 1:
                raise ConflictError(f"{table} changed while it was rewritten")
            first = 0 if replaces else last.get("next", 0)
            entry = {
                "number": number,
                "folder": folder,
                "rows": stats["rows"],
                "shift": first,
                # Ids go on after the largest one so far, also across replacements of a table.
                "next": first + highest if table in NUMBERED else max(last.get("next", 0), highest),
                "since": number if replaces else last.get("since", 1),
                "writers": last.get("writers", {}) | ({writer: [turn, number]} if writer else {}),
            }
            if fs.write_new(self.spark, self._entry_path(table, number), json.dumps(entry)):
                return entry

    def _write(self, table: str, rows: DataFrame, replaces: bool, writer: str | None, turn: int, based_on: int | None = None) -> dict:
        done = self.entry(table).get("writers", {}).get(writer)
        if done and done[0] >= turn:
            return self.entry(table, done[1])
        folder = f"write=w{uuid.uuid4().hex}"
        observation, metrics = Observation(), [F.count(F.lit(1)).alias("rows")]
        if "id" in SCHEMAS[table].fieldNames():
            metrics.append(F.max("id").alias("max_id"))
        rows.select(*SCHEMAS[table].fieldNames()).observe(observation, *metrics).write.parquet(f"{self.path(table)}/{folder}")
        return self._claim(table, folder, observation.get, replaces, writer, turn, based_on)

    # ------------------------------------------------------------ reading and writing

    def append(self, table: str, rows: DataFrame, writer: str | None = None, turn: int = 0) -> dict:
        """Add ``rows`` and return the entry; if ``writer`` already stored this or a later ``turn``, that write's entry."""
        return self._write(table, rows, False, writer, turn)

    def replace(self, table: str, rows: DataFrame, writer: str | None = None, turn: int = 0, based_on: int | None = None) -> dict:
        """Make ``rows`` the whole table.  With ``based_on``, only if that is still its newest version."""
        return self._write(table, rows, True, writer, turn, based_on)

    def read(self, table: str) -> DataFrame:
        """The table as of now; a missing table is an error, not an empty result."""
        last = self.entry(table)
        if not last:
            raise FileNotFoundError(f"no stored table {table!r} under {self.root}")
        if last["since"] == last["number"]:
            return self.read_entries(table, [last])
        paths = [self._entry_path(table, n) for n in range(last["since"], last["number"] + 1)]
        return self.read_entries(table, self.spark.read.schema("folder string, rows long, shift long").json(paths).collect())

    def read_entries(self, table: str, entries: list) -> DataFrame:
        """The rows of some of the table's writes."""
        held = {e["folder"]: e["shift"] for e in entries if e["rows"]}
        if not held:
            return self.empty(table)
        reader = self.spark.read.schema(SCHEMAS[table])
        if table not in NUMBERED:
            return reader.parquet(*(f"{self.path(table)}/{folder}" for folder in held))
        rows = reader.option("basePath", self.path(table)).parquet(*(f"{self.path(table)}/{folder}" for folder in held))
        shifts = self.spark.createDataFrame([(folder.partition("=")[2], shift) for folder, shift in held.items()], "write string, shift long")
        # One row for each write.
        rows = rows.join(F.broadcast(shifts), "write").withColumn("id", F.col("id") + F.col("shift"))
        return rows.select(*SCHEMAS[table].fieldNames())
