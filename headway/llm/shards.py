"""Deals records into shards of nearly equal size by range partitioning with sampled splitters.

Records are ordered by a hash of their text, so copies of a text lie side by
side and mostly share a shard. A size-weighted sample of that order gives the
splitters of many ranges; a range that turns out overfull, for example because
one text is very frequent, is subdivided by document ID. Sizes are then summed
along the ranges, and shards are cut from the total where their share is full.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.session import materialize

#: Bytes that a record takes in a shard besides its text.
RECORD_OVERHEAD = 8
#: Ranges per shard, and expected number of sampled keys per range.
RANGES_PER_SHARD, KEYS_PER_RANGE = 16, 50


def record_size(text: str = "text") -> Column:
    return (F.octet_length(F.coalesce(F.col(text), F.lit(""))) + RECORD_OVERHEAD).cast("long")


def sample_splitters(sized: DataFrame, ranges: int) -> list[int]:
    """Keys that cut the records into ranges of nearly equal total size, from a size-weighted sample.

    A record enters with a chance in proportion to its size. The chance comes from
    a hash, so a repeated run draws the same sample. Its expected number of keys
    does not depend on the number of records.
    """
    total = sized.agg(F.sum("size")).first()[0] or 0
    if not total:
        return []
    chance = F.col("size") * (ranges * KEYS_PER_RANGE / total)
    drawn = F.pmod(F.xxhash64("order_key", "tie_key", F.lit("sample")), F.lit(1 << 40)) / float(1 << 40)
    keys = np.sort([row[0] for row in sized.where(drawn < chance).select("order_key").collect()])
    if not len(keys):
        return []
    return sorted(set(keys[(np.arange(1, ranges) * len(keys)) // ranges].tolist()))


def assign_shards(docs: DataFrame, shards: int, carried: list[Column] | None = None) -> DataFrame:
    """All rows of ``docs`` as ``row``, with ``size``, ``shard`` (from 0) and ``slot`` (from 0, without gaps).

    ``row`` holds all columns or only those ``carried``, which saves moving the texts.
    Shard sizes differ by about one record. Null texts have the size of an empty
    one; repeated rows each get a slot; an empty table gives an empty result.
    """
    sized = docs.select(F.struct(*(carried or docs.columns)).alias("row"), record_size().alias("size"),
                        F.xxhash64("text").alias("order_key"), F.xxhash64("doc_id").alias("tie_key"))
    ranges = shards * RANGES_PER_SHARD
    splitters = np.array(sample_splitters(sized, ranges), dtype=np.int64)

    @F.pandas_udf("int")
    def range_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splitters, keys.to_numpy(), side="right"), dtype="int32")

    ranged = materialize(sized.withColumn("range", range_of("order_key")), "ranged-records")
    fill = ranged.groupBy("range").agg(F.sum("size").alias("bytes"))
    fair = (fill.agg(F.sum("bytes")).first()[0] or 0) / ranges
    parts = F.greatest(F.ceil(F.col("bytes") / F.lit(max(fair, 1.0))), F.lit(1)).cast("int")
    cell = ranged.join(F.broadcast(fill.select("range", parts.alias("parts"))), "range").withColumn(
        "part", F.pmod("tie_key", "parts").cast("int"))

    in_order = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    cells = cell.groupBy("range", "part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    before = materialize(cells.select(
        "range", "part", F.coalesce(F.sum("bytes").over(in_order), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(in_order), F.lit(0)).alias("rows_before")), "range-offsets")
    total = cells.agg(F.sum("bytes")).first()[0] or 1

    in_cell = Window.partitionBy("range", "part").orderBy("order_key", "tie_key", "size")
    middle = (F.col("bytes_before") + F.sum("size").over(in_cell.rowsBetween(Window.unboundedPreceding, 0))
              - F.col("size") / 2)
    placed = materialize(cell.join(F.broadcast(before), ["range", "part"]).select(
        "row", "size", F.least(F.floor(middle * shards / total), F.lit(shards - 1)).cast("int").alias("shard"),
        (F.col("rows_before") + F.row_number().over(in_cell) - 1).alias("place")), "placed-records")
    opens = placed.groupBy("shard").agg(F.min("place").alias("opens"))
    return placed.join(F.broadcast(opens), "shard").select(
        "row", "size", "shard", (F.col("place") - F.col("opens")).alias("slot"))


def write_shards(docs: DataFrame, shards: int, path: str) -> None:
    """Writes ``docs`` as one Parquet folder per shard, each in slot order."""
    dealt = assign_shards(docs, shards)
    (dealt.repartition(shards, "shard").sortWithinPartitions("shard", "slot")
     .select("row.*", "slot", "shard").write.partitionBy("shard").parquet(path))
