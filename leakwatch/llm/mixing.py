"""Mixing sources to target weights by weighted fair queueing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_WORD = r"[^\x20\x09-\x0D]+"
_GAP = r"[\x20\x09-\x0D]+"
# A source's shuffled documents are summed up in so many even parts.
_PARTS = 1024


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), max_passes: int = 3) -> DataFrame:
    """``target`` words of each source in ``sizes`` (source, source_size).

    Sources by code point, null last, take the ``weights`` in turn and share
    the words of all sources. A source gives at most ``max_passes`` times its
    size; what it cannot give is shared among the others by weight. In the
    order of size per weight the sources that reach that bound come first,
    so one pass over the small table of sources finds the level at which the
    rest meet the total.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_level = Window.orderBy("full_at", "place")
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") - 1) % len(weights) + 1)
    placed = sizes.withColumn("place", F.row_number().over(by_name)) \
        .withColumn("weight", turn.cast("double")) \
        .withColumn("bound", (F.lit(max_passes) * F.col("source_size")).cast("double")) \
        .withColumn("full_at", F.col("bound") / F.col("weight"))
    full = F.coalesce(F.sum("bound").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    total = F.sum("source_size").over(Window.partitionBy())
    open_weight = F.sum("weight").over(by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = placed.withColumn("level", (total - full) / open_weight)
    reached = levels.withColumn("level", F.when(F.col("level") <= F.col("full_at"), F.col("level")))
    first = F.first("level", ignorenulls=True).over(
        by_level.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return reached.withColumn("target", F.least("bound", F.coalesce(first, "full_at") * F.col("weight"))) \
        .select("source", "source_size", "target")


def schedule(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), max_passes: int = 3,
             seed: int = 7) -> DataFrame:
    """What a mix takes of each row of ``docs`` (doc_id, source, text).

    Every source serves its documents in a shuffled order, and again from the
    start up to ``max_passes`` times. A document's virtual finish time is the
    words its source has served by then, divided by the source's target; the
    budget is spent at time 1, for every source alike. The document that is
    in service at that moment is cut there, so each source meets its target
    to the word.

    One row per row of ``docs``: row (all its columns), size, source_size,
    target, taken (words, repeats counted) and passes, an array of
    (finish_time, words) of each time that it is taken.
    """
    order = F.xxhash64(F.lit(seed), "doc_id")
    rows = docs.select(F.struct("*").alias("row"), F.struct("source").alias("queue"),
                       F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long").alias("size"),
                       order.alias("spot")) \
        .withColumn("part", F.pmod("spot", F.lit(_PARTS)))
    parts = docs.select(F.struct("source").alias("queue"), F.pmod(order, F.lit(_PARTS)).alias("part"),
                        F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long").alias("size")) \
        .groupBy("queue", "part").agg(F.sum("size").alias("part_size")).checkpoint()
    sizes = parts.groupBy("queue").agg(F.sum("part_size").alias("source_size")) \
        .select("queue.source", "source_size")
    targets = source_targets(sizes, weights, max_passes) \
        .select(F.struct("source").alias("queue"), "source_size", "target")
    before = Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.withColumn("part_start", F.coalesce(F.sum("part_size").over(before), F.lit(0))) \
        .drop("part_size").join(targets, "queue")
    served = Window.partitionBy("queue", "part").orderBy("spot", "row.doc_id", "size") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at = rows.join(starts, ["queue", "part"]) \
        .withColumn("start", F.col("part_start") + F.sum("size").over(served) - F.col("size"))
    begins = lambda turn: turn * F.col("source_size") + F.col("start")
    words = lambda turn: F.greatest(F.lit(0), F.least("size", F.round("target").cast("long") - begins(turn)))
    passes = F.array(*(F.struct(((begins(F.lit(turn)) + F.col("size")) / F.col("target")).alias("finish_time"),
                                words(F.lit(turn)).alias("words"))
                       for turn in range(max_passes)))
    taken = sum((words(F.lit(turn)) for turn in range(1, max_passes)), words(F.lit(0)))
    return at.select("row", "size", "source_size", "target", taken.alias("taken"),
                     F.filter(passes, lambda one: one.words > 0).alias("passes"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), max_passes: int = 3,
                seed: int = 7) -> DataFrame:
    """The mixed stream of ``docs`` (doc_id, source, text), in the order of virtual finish time.

    Documents come as often as ``schedule`` takes them, so a row may come up
    to ``max_passes`` times or not at all; of a document that the budget cuts
    short, the first words stay. Texts without words are never taken. All
    columns of ``docs`` return, whatever their names; null sources are one
    source; an empty table gives no rows.
    """
    taken = schedule(docs, weights, max_passes, seed) \
        .select("row", "size", F.explode("passes").alias("turn"))
    text = F.col("row.text")
    # Splitting off one part more than is kept leaves the rest of the text whole.
    lead = F.when(text.rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0)
    rest = F.element_at(F.split(text, _GAP, F.col("turn.words").cast("int") + 1 + lead), -1)
    cut = F.rtrim(F.substring(text, F.lit(1), F.length(text) - F.length(rest)))
    return taken.orderBy("turn.finish_time", "row.doc_id") \
        .select(F.col("row").withField("text", F.when(F.col("turn.words") < F.col("size"), cut).otherwise(text))
                .alias("row")).select("row.*")
