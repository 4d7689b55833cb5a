"""Secret scanning with an incremental blob ledger.

Every version of a text is addressed by its content.  The ledger records
which blobs each rule version has scanned and what it found; a run scans only
blob and rule pairs that the ledger lacks, then joins the findings back to
every document that holds the blob.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEDGER_SCHEMA = "blob binary, rule string, version int, spans array<struct<start:int,end:int>>"


@dataclass(frozen=True)
class Rule:
    """A pattern whose leftmost non-overlapping matches count if ``group`` has ``least`` characters or more."""

    name: str
    version: int
    pattern: str
    group: int = 0
    least: int = 1


#: Key assignments, cloud access ids and long hexadecimal runs.
RULES = (
    Rule(
        "assign",
        1,
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=8,
    ),
    Rule("access", 1, r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", 1, r"[0-9a-f]{32,}+"),
)


def blob_of(text: Column) -> Column:
    """Content address of a text; NULL is read as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))


def _matches(rule: Rule) -> Column:
    """Per match of ``rule`` in ``text``: characters before it since the last one, its length, the length that must suffice."""
    pattern = F.lit(rule.pattern)
    hits = F.regexp_extract_all("text", pattern, F.lit(0))
    parts = F.regexp_extract_all("text", pattern, F.lit(rule.group)) if rule.group else hits
    return F.arrays_zip(
        F.slice(F.split("text", rule.pattern, -1), F.lit(1), F.size(hits)).alias("gap"), hits.alias("hit"), parts.alias("part")
    )


def scan_unseen(docs: DataFrame, ledger: DataFrame | None = None, rules: Sequence[Rule] = RULES) -> DataFrame:
    """New ledger rows: one for each distinct text in ``docs`` and rule version that ``ledger`` lacks.

    ``docs`` has doc_id and text.  Spans are in code points, end exclusive.
    Texts without a finding get rows too, so they are not scanned again.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("blob", blob_of(F.col("text")))
    blobs = docs.groupBy("blob").agg(F.min("doc_id").alias("doc_id"))
    wanted = F.array(*[F.struct(F.lit(r.name).alias("rule"), F.lit(r.version).alias("version")) for r in rules])
    unseen = blobs.withColumn("_rule", F.explode(wanted)).select("blob", "doc_id", "_rule.rule", "_rule.version")
    if ledger is not None:
        unseen = unseen.join(ledger.select("blob", "rule", "version"), ["blob", "rule", "version"], "left_anti")
    todo = unseen.groupBy("blob", "doc_id").agg(F.collect_set("rule").alias("_todo"))
    # One document stands for each blob; the small side is hashed, so texts are moved once and not sorted.
    chosen = docs.alias("d").join(
        todo.hint("shuffle_hash").alias("t"),
        (F.col("d.blob") == F.col("t.blob")) & F.col("d.doc_id").eqNullSafe(F.col("t.doc_id")),
    ).select("t.blob", "t._todo", "d.text")
    per_rule = F.filter(
        F.array(
            *[
                F.when(
                    F.array_contains("_todo", r.name),
                    F.struct(
                        F.lit(r.name).alias("rule"),
                        F.lit(r.version).alias("version"),
                        F.lit(r.least).alias("least"),
                        F.transform(
                            _matches(r),
                            lambda m: F.struct(
                                F.char_length(m["gap"]).alias("gap"),
                                F.char_length(m["hit"]).alias("hit"),
                                F.char_length(m["part"]).alias("part"),
                            ),
                        ).alias("matches"),
                    ),
                )
                for r in rules
            ]
        ),
        lambda x: x.isNotNull(),
    )
    scanned = chosen.select("blob", F.explode(per_rule).alias("s")).select("blob", "s.*")
    each = scanned.select("blob", "rule", "version", "least", F.posexplode_outer("matches").alias("at", "m"))
    each = each.distinct()  # repeated rows of the chosen document were scanned alike
    so_far = Window.partitionBy("blob", "rule").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("m.gap") + F.col("m.hit")).over(so_far).cast("int")
    spans = each.withColumn("_end", end).select(
        "blob",
        "rule",
        "version",
        F.when(F.col("m.part") >= F.col("least"), F.struct((F.col("_end") - F.col("m.hit")).alias("start"), F.col("_end").alias("end"))).alias("span"),
    )
    return spans.groupBy("blob", "rule", "version").agg(F.sort_array(F.collect_set("span")).alias("spans"))


def findings_by_document(docs: DataFrame, ledger: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Every document with ``spans``: (start, order, kind, end) of all findings, by start and then by rule order."""
    order = {r.name: i for i, r in enumerate(rules)}
    current = F.create_map(*[F.lit(x) for r in rules for x in (r.name, r.version)])
    place = F.create_map(*[F.lit(x) for kv in order.items() for x in kv])
    found = (
        ledger.where((F.size("spans") > 0) & (current[F.col("rule")] == F.col("version")))
        .withColumn("s", F.explode("spans"))
        .groupBy("blob")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct(
                        F.col("s.start").alias("start"), place[F.col("rule")].alias("order"), F.col("rule").alias("kind"), F.col("s.end").alias("end")
                    )
                )
            ).alias("spans")
        )
    )
    return docs.select("doc_id", blob_of(F.col("text")).alias("blob")).join(found, "blob", "left")
