"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target of words (:func:`source_targets`); target / size is how many copies of each of its
documents the mix should hold on average. The whole copies are certain. The rest is an inclusion
probability ``p`` below one: a document draws a uniform number ``u``, and documents are taken in ascending order
of the odds of ``u`` over the odds of ``p`` until the source's target of words is reached. So the sample has a fixed
size, and a document's chance follows its probability. A document that is too long for what is left is passed
over; further turns fill the room with shorter ones until little is left (:data:`NEAR`) or none fits. A turn that leaves
over half the room is followed by one for documents of up to half of it, so the room halves at least every three turns.
If the shortest document left would then miss the target by less than leaving it out does, it is taken too.

What is taken is fully described by a few numbers for each source (the mix plan): a size and a rank up to
which documents are taken, for each turn. Ranks are summed in buckets, and only the documents of the bucket in which a
target is reached are sorted, so no task holds a source. Texts are never shuffled, reruns take the same rows.

A document's size is its number of words (runs of anything but space and U+0009 to U+000D); null and
empty texts have size 0, are never taken, and don't count. A null source is a source of its own. Rows that repeat a
``doc_id`` and text are taken or left together. Other columns are passed through by :func:`mix`, but for those
that it adds; an empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarrydex.session import checkpoint_dir

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_COPIES = 2
NEAR = 0.001
BROADCAST_SOURCES = 50_000

_BUCKET_BITS, _KEY_BITS = 12, 52
_CUTS = "array<struct<size:bigint,key:bigint>>"


def sized(docs: DataFrame) -> DataFrame:
    """``docs`` with ``size`` and ``draw``, a number from 0 to 1 that depends on ``doc_id`` and ``text`` alone."""
    words = F.size(F.array_remove(F.split(F.coalesce("text", F.lit("")), "[ \\t-\\r]+"), ""))
    draw = (F.pmod(F.xxhash64("doc_id", "text", F.lit("mix")), F.lit(1 << 40)) + 0.5) / float(1 << 40)
    return docs.withColumns({"size": words.cast("long"), "draw": draw})


def source_targets(
    rows: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most_copies: int = MOST_COPIES
) -> DataFrame:
    """``source``, ``source_size`` and ``target``, one row for each source.

    Sources in the order of their names (null last) take the ``weights`` in turn and share ``share`` times all
    words by them. No target exceeds ``most_copies`` times its source; what is above goes to the others.
    """
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*map(F.lit, weights)), number % len(weights))
    most = most_copies * F.col("source_size")
    weighed = sources.select("source", "source_size", weight.alias("weight"), most.alias("most"))
    # If the sources with the smallest limits for their weight are held to these, the rest over the other
    # weights is what one unit of weight gets. The right number of held sources makes that largest.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    left = share * F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("most").over(before), F.lit(0))
    levels = weighed.withColumn("level", left / F.sum("weight").over(after))
    target = F.least(F.col("most").cast("double"), F.max("level").over(Window.partitionBy()) * F.col("weight"))
    return levels.select("source", "source_size", target.alias("target"))


def _small(plan: DataFrame) -> DataFrame:
    """The plan, marked for broadcast if it is known to be small."""
    return F.broadcast(plan) if plan.count() <= BROADCAST_SOURCES else plan


def _with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    plan = plan.withColumnRenamed("source", "_source")
    return rows.join(plan, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")


def _key() -> Column:
    """The Pareto rank as a whole number: the odds of the draw over the odds of inclusion, squeezed into 52 bits."""
    p = F.col("ratio") - F.floor("ratio")
    rank = F.col("draw") / (1 - F.col("draw")) * (1 - p) / F.nullif(p, F.lit(0.0))
    return F.floor(rank / (1 + rank) * float((1 << _KEY_BITS) - 1))


def _taken() -> Column:
    return F.exists("cuts", lambda cut: (F.col("size") <= cut["size"]) & (_key() <= cut["key"]))


def _near_enough() -> Column:
    return F.col("room") < F.greatest(NEAR * F.col("target"), F.lit(1.0))


def _with_cut(plan: DataFrame, cuts: DataFrame, **state: Column) -> DataFrame:
    """The plan with one more cut for each source in ``cuts`` (``source``, ``cut`` and the words ``used``)."""
    return _with_plan(plan, cuts).select(
        "source",
        "source_size",
        "target",
        "ratio",
        F.when(F.col("cut").isNotNull(), F.concat("cuts", F.array("cut"))).otherwise(F.col("cuts")).cast(_CUTS).alias("cuts"),
        (F.col("room") - F.coalesce("used", F.lit(0))).alias("room"),
        *(value.alias(name) for name, value in state.items()),
    )


def plan_mix(rows: DataFrame, targets: DataFrame, turns: int | None = None) -> DataFrame:
    """The mix plan for :func:`sized` rows: ``source``, ``source_size``, ``target``, ``ratio``, ``cuts`` and ``room``.

    ``turns`` ends the filling of targets early.
    """
    checkpoint_dir(rows.sparkSession)
    ratio = F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0))
    # A ratio that misses a whole number by rounding alone is that number.
    ratio = F.when(F.abs(ratio - F.round(ratio)) < 1e-9, F.round(ratio)).otherwise(ratio)
    plan = targets.withColumn("ratio", ratio).select(
        "source",
        "source_size",
        "target",
        "ratio",
        F.array().cast(_CUTS).alias("cuts"),
        (F.col("target") - F.floor("ratio") * F.col("source_size")).alias("room"),
        F.lit(True).alias("open"),
        F.lit(False).alias("halved"),
    ).checkpoint()
    narrow = rows.select("source", "size", "draw")
    longest = F.when(F.col("halved"), F.col("room") / 2).otherwise(F.col("room"))
    done = 0
    while done != turns and not plan.where("open").isEmpty():
        done += 1
        fitting = F.col("open") & (F.col("size") > 0) & (F.col("size") <= longest)
        open_rows = _with_plan(narrow, _small(plan)).where(fitting & ~_taken())
        keyed = open_rows.select("source", "size", "room", _key().alias("key")).where("key is not null")
        bucket = F.shiftright("key", _KEY_BITS - _BUCKET_BITS)
        sums = keyed.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("n"), F.first("room").alias("room"))
        running = sums.withColumn("upto", F.sum("n").over(Window.partitionBy("source").orderBy("bucket")))
        fits = F.col("upto") <= F.col("room")
        edges = running.groupBy("source").agg(
            F.coalesce(F.max(F.when(fits, F.col("upto"))), F.lit(0)).alias("full"),
            F.coalesce(F.max(F.when(fits, F.col("bucket"))), F.lit(-1)).alias("last_full"),
            F.min(F.when(~fits, F.col("bucket"))).alias("edge"),
        ).checkpoint()
        at_edge = _with_plan(keyed, _small(edges)).where(bucket == F.col("edge"))
        # Equal ranks are summed together, so the order of repeated rows doesn't matter.
        upto = F.col("full") + F.sum("size").over(Window.partitionBy("source").orderBy("key"))
        exact = at_edge.withColumn("upto", upto).where("upto <= room").groupBy("source").agg(
            F.max("key").alias("key"), F.max("upto").alias("used")
        )
        used = F.coalesce("used", "full")
        key = F.coalesce("key", F.shiftleft(F.col("last_full") + 1, _KEY_BITS - _BUCKET_BITS) - 1)
        cuts = _with_plan(edges, exact).select("source", key.cast("long").alias("key"), used.alias("used"))
        cuts = _with_plan(plan.select("source", F.floor(longest).alias("size")), cuts).where("used > 0").select(
            "source", F.struct("size", "key").alias("cut"), "used"
        )
        took = F.coalesce("used", F.lit(0))
        plan = _with_cut(plan, cuts, open=F.col("open") & (F.col("halved") | (took > 0)), halved=~F.col("halved") & (took < F.col("room") / 2))
        plan = plan.withColumn("open", F.col("open") & ~_near_enough()).checkpoint()
    if turns is None:
        left = _with_plan(narrow, _small(plan.where(~_near_enough()))).where("size > room and size < 2 * room").where(~_taken())
        shortest = left.select("source", F.struct("size", _key().alias("key")).alias("cut")).where("cut.key is not null")
        plan = _with_cut(plan, shortest.groupBy("source").agg(F.min("cut").alias("cut")).withColumn("used", F.col("cut.size"))).checkpoint()
    return plan


def count_copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """:func:`sized` rows with ``source_size``, ``target`` and ``copies``: how often the mix takes each row."""
    copies = F.when(F.col("size") > 0, F.floor("ratio") + F.coalesce(_taken(), F.lit(False)).cast("int")).otherwise(0)
    return _with_plan(rows, _small(plan)).withColumn("copies", copies.cast("int")).drop("ratio", "cuts", "room", "open", "halved")


def mix(
    docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most_copies: int = MOST_COPIES
) -> DataFrame:
    """The rows of the mix: each row of ``docs`` as often as it is taken, with its own columns only."""
    checkpoint_dir(docs.sparkSession)
    rows = sized(docs.select("doc_id", "text", "source"))
    narrow = rows.select("source", "size", "draw").checkpoint()
    plan = plan_mix(narrow, source_targets(narrow, weights, share, most_copies))
    own = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row")
    counted = count_copies(sized(docs.select("doc_id", "text", "source", own)), plan)
    return counted.where("copies > 0").select("_row", F.explode(F.sequence(F.lit(1), "copies"))).select("_row.*")
