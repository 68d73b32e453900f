"""Left join of a large table to a lookup table, whatever the sizes and the skew."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, VariantType

#: Rows of one key that one task takes in a shuffled join.
HOT_ROWS = 1_000_000


def lookup_join(rows: DataFrame, key: str, table: DataFrame, small: bool, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Add to ``rows`` the columns of ``table``, which has one row per ``key``; null where
    there is none.

    A ``small`` table is broadcast.  Otherwise both sides are shuffled by the key.  A key
    with more than ``hot_rows`` rows is then split over several tasks, each of which gets
    the key's entry, and rows with a null key are spread evenly, as they match nothing."""
    entry = table.withColumnRenamed(key, "__key")
    if small:
        return rows.join(F.broadcast(entry), F.col(key) == F.col("__key"), "left").drop("__key")
    hot = (rows.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("__hot")).count().where(F.col("count") > hot_rows)
           .select("__hot", F.ceil(F.col("count") / hot_rows).cast("int").alias("__parts")))
    # A row's part follows from its content, so a repeated task deals it to the same place.
    content = F.xxhash64(*(f.name for f in rows.schema if not isinstance(f.dataType, (MapType, VariantType))))
    parts = F.when(F.col(key).isNull(), 1 << 20).otherwise(F.coalesce("__parts", F.lit(1)))
    dealt = (rows.join(F.broadcast(hot), F.col(key) == F.col("__hot"), "left")
             .withColumn("__part", F.pmod(content, parts).cast("int")).drop("__hot", "__parts"))
    copies = (entry.join(F.broadcast(hot), F.col("__key") == F.col("__hot"), "left")
              .withColumn("__copy", F.explode(F.sequence(F.lit(0), F.coalesce("__parts", F.lit(1)) - 1))).drop("__hot", "__parts"))
    return (dealt.join(copies.hint("merge"), (F.col(key) == F.col("__key")) & (F.col("__part") == F.col("__copy")), "left")
            .drop("__key", "__part", "__copy"))
