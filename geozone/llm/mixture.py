"""Mix sources of text to target weights.

Sizes are counted in words.  Each source's documents are laid end to end in a seeded
order and cut into blocks of equal size.  Blocks are given out by the Sainte-Laguë
rule: a source's next block always goes to the highest quotient of target by
1/2, 3/2, 5/2, ... blocks.  The output is made of shards; each takes the next
quotients in turn, so its quotas are whole numbers and the shards so far always
follow the targets.  A source's blocks are drawn in a seeded order, and each shard takes
as many of the next ones as its quota says.  A source whose target is above its size
starts over, so it repeats each block as often as the others or once more.

Everything is DataFrame work.  Positions come from two levels of running sums, so
no task handles a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import read, settle, word_count

BLOCK_WORDS = 64
SHARD_WORDS = 1_000_000
MOST_REPEATS = 3
LANE_ROWS = 5000
#: Larger than any number of blocks of a source, and prime: steps of this size visit every block once.
STRIDE = (1 << 61) - 1


def source_targets(sizes: DataFrame) -> DataFrame:
    """(source, source_size, target) from one row per source (source, source_size).

    Sources in code-point order, null last, weigh 1, 2, 3 in turn and share the total.
    Those without words have their weights too, but are left out of the result.
    No target passes MOST_REPEATS times the source's size; what is over goes to the
    others by weight.  With the sources sorted by size per weight, some first ones are
    full and the rest share what remains; the first source that its share doesn't fill
    tells the level."""
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source"))
    caps = sizes.withColumn("weight", (place - 1) % 3 + 1).where("source_size > 0").withColumn("most", F.col("source_size") * MOST_REPEATS)
    fullest = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    before = fullest.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    full = F.col("most") <= F.col("weight") * F.col("level")
    return (caps.withColumn("level", level)
            .withColumn("level", F.min(F.when(~full, F.struct(F.row_number().over(fullest), "level"))).over(everything)["level"])
            .select("source", "source_size", F.least(F.col("most").cast("double"), F.coalesce(F.col("weight") * F.col("level"), "most")).alias("target")))


def with_shards(targets: DataFrame, shard_words: int) -> DataFrame:
    """Add ``shards``, the number of shards of the whole mix."""
    return targets.withColumn("shards", F.ceil(F.sum("target").over(Window.partitionBy(F.lit(1))) / shard_words).cast("int"))


def shard_quotas(targets: DataFrame, block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS) -> DataFrame:
    """(source, shard, quota): whole blocks of each source in each shard.

    When a share s of all blocks has been given out by highest quotients, a source has
    target * s / block blocks, rounded: the quotients of those are the ones above the
    bar.  A shard's quota is what its share adds."""
    given = lambda shard: F.round(F.col("target") * shard / F.col("shards") / block_words)
    return (with_shards(targets, shard_words).withColumn("shard", F.explode(F.expr("sequence(1, shards)")))
            .select("source", "shard", (given(F.col("shard")) - given(F.col("shard") - 1)).cast("long").alias("quota")))


def block_draws(block_words: int, seed: int) -> Column:
    """(shard, words) for each time that the mix takes a block, or a part of one, of the
    words from ``begin`` to ``end`` of a source with ``quota``, ``blocks``, ``target`` and ``shards``.

    A block's turn is its place in the seeded order: steps of STRIDE, so all differ.  It is
    drawn at this turn and after each further round of all blocks, until the quota is
    reached.  The first ``given`` draws are those of the first shards."""
    steps = f"({STRIDE} % blocks)"
    turn = (f"if(blocks < 3000000000, (block * {steps} + {seed}) % blocks, "
            f"cast((cast(block AS decimal(18)) * cast({steps} AS decimal(18)) + {seed}) % blocks AS bigint))")
    words = f"least(end, (block + 1) * {block_words}) - greatest(begin, block * {block_words})"
    given = lambda shard: f"round(target * ({shard}) / shards / {block_words})"
    likely = f"cast(ceil((draw + 0.5D) * {block_words} * shards / target) AS int)"
    shard = f"aggregate(array(0), {likely}, (s, _) -> if({given('s - 1')} > draw, s - 1, if({given('s')} <= draw, s + 1, s)))"
    return F.expr(f"""
        flatten(transform(
            transform(sequence(begin div {block_words}, (end - 1) div {block_words}), block -> struct({turn} AS turn, {words} AS words)),
            b -> transform(filter(transform(sequence(0, {MOST_REPEATS - 1}), round -> b.turn + round * blocks), draw -> draw < quota),
                           draw -> struct({shard} AS shard, b.words AS words))))""")


def mix_sources(docs: DataFrame, seed: int = 17, block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS) -> DataFrame:
    """Per row of ``docs`` (doc_id, text, source): doc_id, source, size, source_size,
    target (of its source), taken, the words that the mix takes of it, and draws, the
    shards that take them with the words of each block.

    A document at a block's edge may be taken in part.  None is taken more than
    MOST_REPEATS times.  Null and empty texts have size 0 and nothing taken; the null
    source is a source; a source without words has target 0.  Repeated rows count one
    by one.  A rerun gives the same result; other columns are not read."""
    sizes = settle(docs.select(F.col("doc_id").cast("long"), "source", word_count(F.col("text")).alias("size")))
    lanes = F.greatest(F.lit(1), F.ceil(F.lit(sizes.count() / LANE_ROWS))).cast("long")
    laid = sizes.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "size")).withColumn("lane", F.pmod("draw", lanes))
    per_lane = laid.groupBy("source", "lane").agg(F.sum("size").alias("words"))
    lane_start = per_lane.withColumn("lane_start", F.sum("words").over(Window.partitionBy("source").orderBy("lane")) - F.col("words"))
    sources = per_lane.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = settle(source_targets(sources))
    # The quotas of all shards together: see shard_quotas.
    plan = (with_shards(targets, shard_words).withColumn("blocks", F.ceil(F.col("source_size") / block_words))
            .withColumn("quota", F.least(F.round(F.col("target") / block_words).cast("long"), F.col("blocks") * MOST_REPEATS)))

    in_lane = Window.partitionBy("source", "lane").orderBy("draw", "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lane_start = lane_start.select(F.col("source").alias("s"), F.col("lane").alias("l"), "lane_start")
    placed = laid.withColumn("end", F.sum("size").over(in_lane))
    placed = placed.join(lane_start, placed.source.eqNullSafe(lane_start.s) & (placed.lane == lane_start.l)).drop("s", "l")
    placed = placed.withColumn("end", F.col("end") + F.col("lane_start")).withColumn("begin", F.col("end") - F.col("size"))
    plan = plan.withColumnRenamed("source", "s")
    placed = placed.join(plan, placed.source.eqNullSafe(plan.s), "left").drop("s")
    placed = placed.withColumn("draws", F.when(F.col("size") > 0, block_draws(block_words, seed)))
    taken = F.coalesce(F.aggregate("draws", F.lit(0).cast("long"), lambda total, draw: total + draw["words"]), F.lit(0))
    return placed.select("doc_id", "source", "size", F.coalesce("source_size", F.lit(0)).cast("long").alias("source_size"),
                         F.coalesce("target", F.lit(0.0)).alias("target"), taken.cast("long").alias("taken"), "draws")


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every stored document a mix to target weights takes."""
    return mix_sources(read(spark, folder, "documents"))
