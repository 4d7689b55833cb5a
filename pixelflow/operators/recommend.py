"""Product recommendations from what users with similar carts and purchases chose.

Products are alike when the same users chose them: the similarity of two is the
number of users who have both, divided by the square root of the product of the
numbers who have either (the cosine of their user sets).  A product is scored for
a user by its similarities to all that the user has.

Users with the same products get the same answer, so everything is computed once
for each different set of products.

Scores of all sets and products are far more than their inputs, so they never
leave the task that adds them up: it gets some thousand sets and the similarities of
the products in them, and gives back the best products of each set.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pixelflow.operators.items import event_items
from pixelflow.session import cut_lineage

CHOOSING_EVENTS = ("add_to_cart", "purchase")
#: Products of one set that a task pairs with as many others at a time.
BLOCK = 1000
#: Sets that a task scores with one copy of the similarities.
SETS = 4096
#: Similarities that a task holds; if there are more, the products to score are dealt over several tasks.
SIMILARITIES = 2_000_000
#: Similarities that a task adds up at a time.
TERMS = 4_000_000


def chosen_sets(enriched: DataFrame) -> DataFrame:
    """(user_id, skus, set) of each known user: the different products in carts and purchases, sorted, and a digest of them."""
    named = F.col("user_id").isNotNull() & ~F.col("user_id").isin("", "undefined")
    items = event_items(enriched.where(F.col("event_type").isin(*CHOOSING_EVENTS) & named)).where(F.col("sku").isNotNull())
    users = items.groupBy("user_id").agg(F.array_sort(F.collect_set("sku")).alias("skus"))
    return users.withColumn("set", F.md5(F.to_json("skus").cast("binary")))


def similarities(sets: DataFrame, block: int = BLOCK) -> DataFrame:
    """(sku, other, similarity) of all products that some user has both of, in both directions.

    ``sets`` has set, skus and users, the number of users with that set.  Large
    sets are paired in blocks on several tasks, and pairs are counted before they are shuffled.
    """
    last = F.floor((F.size("skus") - 1) / block).cast("int")
    dealt = (
        sets.withColumn("i", F.explode(F.sequence(F.lit(0), last)))
        .withColumn("j", F.explode(F.sequence(F.col("i"), last)))
        .select("set", "users", "i", "j", *(F.slice("skus", F.col(at) * block + 1, block).alias(f"skus_{at}") for at in "ij"))
        .repartition("set", "i", "j")
    )
    pairs = dealt.select("users", "skus_j", F.explode("skus_i").alias("a")).select("users", "a", F.explode("skus_j").alias("b"))
    both = pairs.where("a < b").groupBy("a", "b").agg(F.sum("users").alias("both"))
    have = sets.select("users", F.explode("skus").alias("sku")).groupBy("sku").agg(F.sum("users").alias("n"))
    counted = both.join(have.toDF("a", "n_a"), "a").join(have.toDF("b", "n_b"), "b")
    similarity = F.col("both") / F.sqrt(F.col("n_a").cast("double") * F.col("n_b"))
    ways = F.array(F.struct(F.col("a").alias("sku"), F.col("b").alias("other")), F.struct(F.col("b").alias("sku"), F.col("a").alias("other")))
    return counted.select(F.explode(ways).alias("pair"), similarity.alias("similarity")).select("pair.*", "similarity")


def best_products(sets: DataFrame, similar: DataFrame, k: int, sets_at_once: int = SETS, similarities_at_once: int = SIMILARITIES) -> DataFrame:
    """(set, sku, score): the ``k`` products with the highest score for each set among those not in it, ties by sku.

    ``similar`` has both directions of each pair.  If its products are dealt over
    several tasks, each gives its own ``k`` best.
    """
    blocks = -(-sets.count() // sets_at_once) or 1
    parts = -(-similar.count() // similarities_at_once) or 1
    block, part = F.pmod(F.xxhash64("set"), F.lit(blocks)).alias("block"), F.pmod(F.xxhash64("other"), F.lit(parts)).alias("part")
    lists = similar.groupBy("sku", part).agg(F.collect_list(F.struct("other", "similarity")).alias("near"))
    lists = lists.select("sku", "part", F.col("near.other").alias("others"), F.col("near.similarity").alias("similarities"))
    needed = sets.select(block, F.explode("skus").alias("sku")).distinct().join(lists, "sku")
    asked = sets.select(block, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part"), "set", "skus")
    terms_at_once = TERMS

    def best(asked: pa.Table, needed: pa.Table) -> pa.Table:
        asked, needed = asked.combine_chunks(), needed.combine_chunks()
        found = []
        if len(asked) and len(needed):
            others = pc.list_flatten(needed["others"]).combine_chunks()
            names = pc.unique(others)
            names = names.take(pc.sort_indices(names))
            column = pc.index_in(others, names).to_numpy()
            similarity = pc.list_flatten(needed["similarities"]).to_numpy()
            lengths = pc.list_value_length(needed["others"]).to_numpy().astype(np.int64)
            starts = np.cumsum(lengths) - lengths
            held = pc.list_flatten(asked["skus"])
            owner = np.repeat(np.arange(len(asked)), pc.list_value_length(asked["skus"]).to_numpy())
            entry = pc.fill_null(pc.index_in(held, needed["sku"].combine_chunks()), -1).to_numpy()
            own = pc.fill_null(pc.index_in(held, names), -1).to_numpy()
            taken = (owner * len(names) + own)[own >= 0]
            owner, entry = owner[entry >= 0], entry[entry >= 0]
            # Whole sets at a time, as many as fit.
            done = np.cumsum(np.bincount(owner, lengths[entry], len(asked)))
            first = 0
            while first < len(asked):
                before = done[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(done, before + terms_at_once, "right")))
                low, high = np.searchsorted(owner, [first, last])
                size = lengths[entry[low:high]]
                at = np.arange(size.sum()) + np.repeat(starts[entry[low:high]] - (np.cumsum(size) - size), size)
                cell = np.repeat(owner[low:high] * len(names), size) + column[at]
                sums = pa.table({"cell": cell, "score": similarity[at]}).group_by("cell", use_threads=False).aggregate([("score", "sum")])
                cell, score = sums["cell"].to_numpy(), sums["score_sum"].to_numpy()
                free = ~np.isin(cell, taken)
                cell, score = cell[free], score[free]
                # Twelve decimals first: the order in which similarities were added up leaves no trace.
                score = (np.floor(score * 1e12 + 0.5).astype(np.int64) + 500_000) // 1_000_000
                row = cell // len(names)
                order = np.lexsort((cell, -score, row))
                row = row[order]
                top = np.arange(len(row)) - np.searchsorted(row, row) < k
                found.append((row[top], cell[order][top] % len(names), score[order][top] / 1e6))
                first = last
        if not found:
            return pa.table({"set": pa.array([], pa.string()), "sku": pa.array([], pa.string()), "score": pa.array([], pa.float64())})
        row, sku, score = map(np.concatenate, zip(*found))
        return pa.table({"set": asked["set"].take(pa.array(row)), "sku": names.take(pa.array(sku)), "score": score})

    return asked.groupBy("block", "part").cogroup(needed.groupBy("block", "part")).applyInArrow(best, "set string, sku string, score double")


def product_recommendations(enriched: DataFrame, k: int = 10, block: int = BLOCK) -> DataFrame:
    """(user_id, rank, sku, score): for each user the ``k`` products with the highest score among those they don't have.

    Equal scores, at six decimals, are ranked by sku.  Users whose products
    nobody has together with others get no row.
    """
    users = cut_lineage(chosen_sets(enriched))
    sets = cut_lineage(users.groupBy("set").agg(F.any_value("skus").alias("skus"), F.count(F.lit(1)).alias("users")))
    scored = best_products(sets, cut_lineage(similarities(sets, block)), k)
    best = Window.partitionBy("set").orderBy(F.desc("score"), "sku")
    top = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return users.select("user_id", "set").join(top, "set").select("user_id", "rank", "sku", "score")
