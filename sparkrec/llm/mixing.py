"""Mix sources to target weights: how many words each source contributes, and from which
documents.

Documents are taken by a hash threshold.  A document's hash falls in one of a fixed number
of buckets; the words of each (source, bucket) are summed, the bucket in which a source's
running total reaches its budget is refined by the next bits of the hash, and so on.  No
document is ever sorted, a larger budget always takes a superset of a smaller one, and a
rerun takes the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkrec.llm.text import read_table, word_count
from sparkrec.session import materialize

WEIGHTS = (5, 2, 1)
BUDGET_SHARE = 1.5
MAX_REPEATS = 2
# Three levels of 12 bits: the last bucket spans one part in 2^36 of a source.
BITS, LEVELS = 12, 3


def hash_position(doc_id: Column, text: Column) -> Column:
    """A document's place in [0, 2^(BITS * LEVELS)); rows equal in id and text share it."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, text), 64 - BITS * LEVELS)


def source_targets(totals: DataFrame) -> DataFrame:
    """Adds ``target`` to one row per source with its ``source_size``.

    The sources, in code-point order and null last, weigh 5, 2, 1, 5, 2, 1 and so on.
    They share BUDGET_SHARE times all words by weight; no target exceeds MAX_REPEATS times
    its source, and what is over goes to the others by weight.  With sources ordered by
    how soon they reach that limit, one pass of running sums finds who does.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*[F.lit(float(w)) for w in WEIGHTS])
    t = totals.select("source", "source_size", F.get(weights, F.pmod(rank, F.lit(len(WEIGHTS)))).alias("weight"))
    limit = F.col("source_size") * F.lit(float(MAX_REPEATS))
    t = t.select("*", limit.alias("limit"), (limit / F.col("weight")).alias("fills_at"))
    order = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    spent, weight_before = (F.coalesce(F.sum(c).over(before), F.lit(0.0)) for c in ("limit", "weight"))
    budget = F.sum("source_size").over(everything) * F.lit(BUDGET_SHARE)
    level = (budget - spent) / (F.sum("weight").over(everything) - weight_before)
    t = t.select("*", level.alias("level"))
    # The words per unit of weight for every source that stays below its limit.
    rate = F.max(F.when(F.col("fills_at") > F.col("level"), F.col("level"))).over(everything)
    return t.select(
        "source", "source_size", F.least(F.col("limit"), F.coalesce(rate * F.col("weight"), F.col("limit"))).alias("target")
    )


def thresholds(sized: DataFrame) -> DataFrame:
    """One row per source: source_size, target, ``copies`` (whole passes over the source)
    and ``below``: documents whose hash position is lower are taken once more.

    ``sized`` has one row per document with source, size and position.  The budget left
    after the whole passes is met to within half the words of one last hash position.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    plan = source_targets(totals).select("*", copies.alias("copies"))
    rest = F.col("target") - F.col("copies") * F.col("source_size")
    plan = materialize(plan.select("*", rest.alias("rest"), F.lit(0).cast("long").alias("prefix")), "mix-plan")
    for level in range(1, LEVELS + 1):
        shift = BITS * (LEVELS - level)
        bucket = F.shiftright("position", shift)
        inside = sized.alias("d").join(
            plan.select("source", "prefix").alias("p"),
            F.col("d.source").eqNullSafe(F.col("p.source")) & (F.shiftright(F.col("d.position"), shift + BITS) == F.col("p.prefix")),
        )
        sums = inside.groupBy(F.col("d.source").alias("source"), bucket.alias("bucket")).agg(F.sum("size").alias("words"))
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        sums = sums.select("source", "bucket", "words", (upto - F.col("words")).alias("before"))
        hit = (
            sums.alias("s").join(plan.select("source", "source_size", "target", "copies", "rest").alias("p"), F.col("s.source").eqNullSafe(F.col("p.source")))
            .where(F.col("before") <= F.col("rest"))
            .groupBy(F.col("p.source").alias("source"), "source_size", "target", "copies")
            .agg(F.max_by(F.struct("bucket", "words", (F.col("rest") - F.col("before")).alias("rest")), "bucket").alias("b"))
        )
        plan = materialize(
            hit.select("source", "source_size", "target", "copies", F.col("b.rest").alias("rest"), F.col("b.bucket").alias("prefix"), F.col("b.words").alias("words")),
            "mix-plan",
        )
    # Whichever comes nearer to the budget: with or without the last hash position.  A budget
    # of whole passes takes nothing more, not even documents without words.
    below = F.when(F.col("target") > F.col("copies") * F.col("source_size"), F.col("prefix") + F.when(F.col("rest") * 2 > F.col("words"), 1).otherwise(0)).otherwise(0)
    return plan.select("source", "source_size", "target", "copies", below.alias("below"))


def _times(copies: Column, position: Column, below: Column) -> Column:
    return copies + F.when(position < below, 1).otherwise(0)


def sizes(docs: DataFrame) -> DataFrame:
    """doc_id, source, size in words and hash position of every document, written once."""
    return materialize(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), hash_position(F.col("doc_id"), F.col("text")).alias("position")),
        "mix-sizes",
    )


def mix(docs: DataFrame) -> DataFrame:
    """The mixed corpus: the columns of ``docs``, each document as often as the mix takes it
    (0 to MAX_REPEATS times).

    Needs the columns doc_id, text and source.  A null text has no words; null sources
    form a source of their own; an empty table gives an empty mix.
    """
    plan = thresholds(sizes(docs)).select(F.struct("source", "copies", "below").alias("_plan"))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    packed = docs.select(row)
    times = _times(F.col("_plan.copies"), hash_position(F.col("row.doc_id"), F.col("row.text")), F.col("_plan.below"))
    taken = packed.join(plan, F.col("row.source").eqNullSafe(F.col("_plan.source"))).select("row", times.alias("times"))
    return taken.where(F.col("times") > 0).select("row", F.explode(F.sequence(F.lit(1), F.col("times")))).select("row.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its size, its source's size and target, and the words taken from it."""
    sized = sizes(read_table(spark, data_dir, "documents", ["doc_id", "text", "source"]))
    joined = sized.alias("d").join(thresholds(sized).alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")))
    taken = F.col("size") * _times(F.col("copies"), F.col("position"), F.col("below"))
    return joined.select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))
