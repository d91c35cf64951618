"""Mixing sources to target weights by a low-discrepancy schedule.

A mix is a sequence of slots, each filled with one block of words.  Slot ``i``
stands at the golden-ratio point ``frac(i * phi)``; cumulative target weights
map the point to a source, so every stretch of the sequence holds the sources
in nearly the wanted proportions.  A source's documents, in shuffled order, lie
end to end on a line of words that is cut into equal blocks; its ``r``-th slot
takes block ``r`` of them, from the start again once all were taken.  Blocks are
short, and shorter still in small sources, which get more slots for it: so a
source meets its target within a few words or a tiny part of its size, however
large the others are.

Running totals are taken within small buckets first and over bucket sums then,
so a source that holds most of the rows is spread over all tasks.  The schedule
grows with the corpus and is spread in the same way.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.session import cut_lineage

BLANKS = r"[ \t-\r]+"
#: Weights of the sources in code-point order, repeated as needed.
WEIGHTS = (3, 1, 2)
#: The golden ratio's fraction, and that of 2**20 times the ratio.
GOLDEN, GOLDEN_STRETCH = 0.6180339887498949, 0.607787409740351
#: Most words of a block, and the blocks that a source has at least unless they would be shorter than a word.
BLOCK_WORDS, BLOCKS = 24, 10_000
#: Sources are looked up by equal parts of the unit interval.
PARTS = 1024
#: Rows that one task puts in order at a time, on average.
BUCKET_ROWS = 4096


def with_running_total(rows: DataFrame, group: str, bucket: str, order: list[str], value: Column) -> DataFrame:
    """Add ``before``: the sum of ``value`` over earlier rows of the group, in order of bucket and ``order``."""
    rows = rows.withColumn("_value", value)
    sums = rows.groupBy(group, bucket).agg(F.sum("_value").alias("_sum"))
    earlier = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(F.col(group).alias("_group"), F.col(bucket).alias("_bucket"),
                       F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    within = Window.partitionBy(group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("_within", F.coalesce(F.sum("_value").over(within), F.lit(0)))
            .join(sums, F.col(group).eqNullSafe(F.col("_group")) & (F.col(bucket) == F.col("_bucket")))
            .withColumn("before", F.col("_start") + F.col("_within"))
            .drop("_value", "_within", "_group", "_bucket", "_start"))


def source_targets(sizes: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``place, source, source_size, target, block_words`` for every source.

    Targets are shares by weight of ``share`` times all words; none exceeds
    ``most`` times its source's size, and what it gives up goes to the others by
    weight.  That is a common level per unit of weight under a ceiling for each
    source, found from running sums over the sources, the lowest ceiling first.
    """
    by_name, by_level = Window.orderBy(F.col("source").asc_nulls_last()), Window.orderBy("ceiling", "place")
    earlier, everything = by_level.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    weights = F.array(*(F.lit(float(w)) for w in WEIGHTS))
    out = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
           .withColumn("place", F.row_number().over(by_name) - 1)
           .withColumn("weight", F.get(weights, F.col("place") % len(WEIGHTS)))
           .withColumn("ceiling", most * F.col("source_size") / F.col("weight"))
           .withColumn("level", (share * F.sum("source_size").over(everything)
                                 - F.coalesce(most * F.sum("source_size").over(earlier), F.lit(0.0)))
                       / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))))
           .withColumn("level", F.max(F.when(F.col("level") <= F.col("ceiling") * (1 + 1e-12), F.col("level")))
                       .over(everything)))
    return out.select("place", "source", "source_size",
                      F.least(most * F.col("source_size"), F.col("level") * F.col("weight")).alias("target"),
                      F.least(F.greatest(F.ceil(F.col("source_size") / BLOCKS), F.lit(1)), F.lit(BLOCK_WORDS))
                      .cast("long").alias("block_words"))


def schedule(targets: DataFrame) -> DataFrame:
    """``slot, place, rank, block``: which source each slot draws from, and which of its blocks.

    ``rank`` numbers a source's slots in schedule order.  No block is taken more
    than twice.
    """
    everything = Window.partitionBy()
    upto = Window.orderBy("place")
    wanted = targets.withColumn("slots", F.col("target") / F.col("block_words"))
    n_slots = ceil(wanted.agg(F.sum("slots")).first()[0] or 0)
    spans = (wanted.withColumn("total", F.sum("slots").over(everything)).where("total > 0")
             .select("place", F.ceil(F.col("source_size") / F.col("block_words")).alias("n_blocks"),
                     (F.sum("slots").over(upto) / F.col("total")).alias("to"))
             .withColumn("from", F.coalesce(F.lag("to").over(upto), F.lit(0.0))).where("to > from")
             .withColumn("part", F.explode(F.sequence(F.floor(F.col("from") * PARTS), F.floor(F.col("to") * PARTS)))))
    # In two parts, so that points stay exact in long schedules.
    point = F.shiftright("slot", 20) * GOLDEN_STRETCH + (F.col("slot") % (1 << 20) + 0.5) * GOLDEN
    slots = (targets.sparkSession.range(n_slots).withColumnRenamed("id", "slot")
             .withColumn("point", point - F.floor(point))
             .withColumn("part", F.floor(F.col("point") * PARTS))
             .join(spans, "part").where("point >= from and point < to")
             .select("slot", "place", "n_blocks", F.floor(F.col("slot") / BUCKET_ROWS).alias("stretch")))
    return (with_running_total(slots, "place", "stretch", ["slot"], F.lit(1))
            .where("before < 2 * n_blocks")
            .select("slot", "place", F.col("before").alias("rank"), (F.col("before") % F.col("n_blocks")).alias("block")))


def laid_out(docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Each document's place on its source's line of words, the sources' targets, and how often blocks are taken.

    The first has ``doc_id, text_key, source, size, place, source_size, target, before, block_words``.
    """
    text = F.coalesce("text", F.lit(""))
    sizes = cut_lineage(docs.select(
        "doc_id", "source", F.size(F.array_remove(F.split(text, BLANKS), "")).cast("long").alias("size"),
        F.xxhash64("text").alias("text_key")))
    n = sizes.count()
    targets = cut_lineage(source_targets(sizes))
    # The shuffle: rows by a hash, whose leading bits deal them to buckets.
    bits = max(1, ceil(log2(max(2, n / BUCKET_ROWS))))
    rows = (sizes.withColumn("shuffled", F.xxhash64("doc_id", "text_key", F.lit("mix")))
            .withColumn("bucket", F.shiftrightunsigned("shuffled", 64 - bits)))
    rows = with_running_total(rows, "source", "bucket", ["shuffled", "doc_id", "size"], F.col("size"))
    known = targets.withColumnRenamed("source", "_source")
    rows = (rows.join(known, F.col("source").eqNullSafe(F.col("_source")))
            .select("doc_id", "text_key", "source", "size", "place", "source_size", "target", "before",
                    "block_words"))
    times = schedule(targets).groupBy("place", "block").agg(F.count(F.lit(1)).alias("times"))
    return rows, targets, times


def words_taken(docs: DataFrame) -> DataFrame:
    """``doc_id, source, size, source_size, target, taken`` for every row of ``docs``.

    ``size`` counts a text's words, ``taken`` the words that the mix takes from
    it, repeats counted, at most twice its size.  A null text has no words, and
    a null source is a source of its own.  The result only depends on the rows,
    not on their order or partitions; extra columns are ignored.
    """
    rows, _, times = laid_out(docs)
    rows = cut_lineage(rows.withColumn("row", F.monotonically_increasing_id()))
    first, last = F.floor(F.col("before") / F.col("block_words")), F.floor(
        (F.col("before") + F.greatest("size", F.lit(1)) - 1) / F.col("block_words"))
    start, end = F.col("block") * F.col("block_words"), (F.col("block") + 1) * F.col("block_words")
    pieces = (rows.where("size > 0").withColumn("block", F.explode(F.sequence(first, last)))
              .select("row", "place", "block", (F.least(end, F.col("before") + F.col("size"))
                                                - F.greatest(start, F.col("before"))).alias("part")))
    taken = pieces.join(times, ["place", "block"]).groupBy("row").agg(F.sum(F.col("part") * F.col("times")).alias("taken"))
    return rows.join(taken, "row", "left").select(
        "doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix as whole documents: each row of ``docs`` none, one or two times, with all its columns.

    A document goes along with the block that holds its first word.  Documents
    without words leave the mix, since they add nothing to it.
    """
    rows, _, times = laid_out(docs)
    copies = (rows.where("size > 0").withColumn("block", F.floor(F.col("before") / F.col("block_words")))
              .join(times, ["place", "block"])
              .groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.col("source").alias("_source"))
              .agg(F.max("times").cast("int").alias("_times")))
    found = docs.join(copies, docs["doc_id"].eqNullSafe(copies["_id"]) & (F.xxhash64(docs["text"]) == copies["_key"])
                      & docs["source"].eqNullSafe(copies["_source"]))
    each = F.explode(F.array_repeat(F.lit(1), copies["_times"])).alias("_copy")
    return found.select(*(docs[c] for c in docs.columns), each).drop("_copy")
