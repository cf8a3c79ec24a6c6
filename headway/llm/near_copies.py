"""Finds all documents whose sets of word shingles overlap by at least three quarters.

Every document lists its shingles in one global order, rare ones first. Two
similar sets must then share shingles near the start of their lists. Each
document publishes a prefix of its list, and the longer the prefix, the more
shared shingles are asked for before a pair is compared in full. Documents
whose prefix holds frequent shingles would meet very many others, so they publish
longer prefixes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.llm.components import components
from headway.llm.text import join_on_key, text_key, word_hashes
from headway.session import broadcast_if_small, materialize

#: Words per shingle.
SHINGLE = 5
#: Number of the most frequent shingles that are told to all tasks, so that they come last in the order.
FREQUENT = 1_000_000
#: Different sets that may share a prefix shingle and still be paired through a join.
CROWD = 32
#: Rows that a table of a few IDs may have to be sent to all tasks, so that texts and prefixes stay where they are.
FEW_IDS = 1_000_000
#: Shingles per block when a crowd is compared block by block.
BLOCK = 200_000


def _shingle_sets(words: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each document, from the hashes of its words."""
    words = words.combine_chunks() if isinstance(words, pa.ChunkedArray) else words
    ends = words.offsets.to_numpy()
    flat = words.values.to_numpy(zero_copy_only=False).view(np.uint64)
    factors = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                        0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], np.uint64)

    def combined(columns: list[np.ndarray]) -> np.ndarray:
        total = np.full(len(columns[0]), len(columns), np.uint64)
        for column, factor in zip(columns, factors):
            total += column * factor
            total ^= total >> np.uint64(29)
        return (total * factors[0]).view(np.int64)

    for start, end in zip(ends[:-1], ends[1:]):
        own = flat[start:end]
        width = min(SHINGLE, len(own))
        yield np.unique(combined([own[i:len(own) - width + 1 + i] for i in range(width)])) if width else \
            np.empty(0, np.int64)


def frequent_shingles(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The shingles that most documents share, sorted, and in how many documents each was seen.

    Counts come from all documents; only shingles that documents of one batch
    share are reported from it. They set the order of shingles, on which the
    amount of work depends but not the result.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(_shingle_sets(batch.column(0)))
            shingles, counts = np.unique(np.concatenate(sets or [np.empty(0, np.int64)]), return_counts=True)
            many = counts > 1
            yield pa.RecordBatch.from_arrays([pa.array(shingles[many]), pa.array(counts[many])], ["shingle", "n"])

    counted = docs.select(word_hashes(F.col("text")).alias("words")).mapInArrow(count, "shingle long, n long")
    counted = materialize(counted.groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") >= CROWD // 4),
                          "frequent-shingles")
    at_least = Window.orderBy(F.desc("n")).rowsBetween(Window.unboundedPreceding, 0)
    lowest = counted.groupBy("n").count().select("n", F.sum("count").over(at_least).alias("shingles")).where(
        F.col("shingles") <= FREQUENT).agg(F.min("n")).first()[0]
    rows = counted.where(F.col("n") >= F.lit(lowest)).select("shingle", "n").toArrow()
    shingles, seen = rows["shingle"].to_numpy(), rows["n"].to_numpy()
    order = np.argsort(shingles)
    return shingles[order], seen[order]


def describe_sets(docs: DataFrame) -> DataFrame:
    """Per row: ``doc_id``, its key, ``n`` (set size), ``set_id`` (hash of the set), ``prefix``, ``reach``.

    ``reach`` is the number of shingles beyond the prefix.
    """
    frequent, seen = frequent_shingles(docs)

    def prefix_of(shingles: np.ndarray) -> np.ndarray:
        n = len(shingles)
        at = np.minimum(np.searchsorted(frequent, shingles), max(len(frequent) - 1, 0))
        common = frequent[at] == shingles if len(frequent) else np.zeros(n, bool)
        crowd = np.where(common, seen[at], 0) if len(frequent) else np.zeros(n, np.int64)
        order = np.argsort(crowd, kind="stable")
        length = n - (3 * n + 3) // 4 + 1
        candidates = int(crowd[order[:length]].sum())
        return shingles[order[:length + candidates.bit_length() * n // 100]]

    @F.arrow_udf("struct<n: long, set_id: long, prefix: array<long>>")
    def describe(words: pa.Array) -> pa.Array:
        sizes, ids, prefixes = [], [], []
        for shingles in _shingle_sets(words):
            sizes.append(len(shingles))
            mixed = shingles.view(np.uint64)
            mixed = (mixed ^ mixed >> np.uint64(31)) * np.uint64(0xD6E8FEB86659FD93)
            ids.append(int((mixed ^ mixed >> np.uint64(32)).sum().view(np.int64)) if len(shingles) else None)
            prefixes.append(prefix_of(shingles) if len(shingles) else shingles)
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), pa.array(prefixes, pa.list_(pa.int64()))],
            ["n", "set_id", "prefix"])

    described = docs.select("doc_id", *text_key(), describe(word_hashes(F.col("text"))).alias("s"))
    return described.select("doc_id", "key_id", "key_text", "s.*", (F.col("s.n") - F.size("s.prefix")).alias("reach"))


def _overlaps(shared: Column, n: Column, m: Column) -> Column:
    """Whether 100 * intersection >= 75 * union, given the sizes of the intersection and of both sets."""
    return 7 * shared >= 3 * (n + m)


def shingles_of(docs: DataFrame, sets: DataFrame, wanted: DataFrame) -> DataFrame:
    """The full shingle sets (``set_id``, ``shingles``) of the wanted set IDs, each read from one document."""
    @F.arrow_udf("array<long>")
    def shingles(words: pa.Array) -> pa.Array:
        return pa.array(list(_shingle_sets(words)), pa.list_(pa.int64()))

    source = sets.join(wanted, "set_id", "left_semi").groupBy("set_id").agg(
        F.min(F.struct("key_id", "key_text")).alias("k")).select("set_id", "k.*")
    source = broadcast_if_small(materialize(source, "set-sources"), FEW_IDS)
    texts = join_on_key(docs.select("text", *text_key()), source, "inner")
    return texts.select("set_id", shingles(word_hashes(F.col("text"))).alias("shingles")).dropDuplicates(["set_id"])


def _links_in_block(rows: pd.DataFrame) -> pd.DataFrame:
    """A spanning set of links between the shingle sets of a block pair."""
    sets = rows["shingles"].tolist()
    sizes, ids = np.array([len(s) for s in sets]), rows["set_id"].to_numpy()
    shingles, where = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)[np.argsort(where, kind="stable")]
    starts = np.searchsorted(np.sort(where), np.arange(len(shingles) + 1))
    group, links, at = np.arange(len(sets)), [], np.concatenate([[0], np.cumsum(sizes)])
    for i in range(len(sets)):
        holders = [owner[starts[t]:starts[t + 1]] for t in where[at[i]:at[i + 1]]]
        shared = np.bincount(np.concatenate(holders), minlength=len(sets))
        close = np.flatnonzero((7 * shared >= 3 * (sizes + sizes[i])) & (group != group[i]))
        for label, j in zip(*np.unique(group[close], return_index=True)):
            links.append((ids[i], ids[close[j]]))
            group[group == label] = group[i]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def crowd_links(crowds: DataFrame, shingles: DataFrame) -> DataFrame:
    """Links inside crowds of sets (``set_id``, ``crowd``), compared block by block.

    A crowd is cut into blocks of bounded size, and each pair of blocks is one
    task's work. A task returns only as many links as connect what it found.
    """
    sized = materialize(crowds.join(shingles, "set_id"), "crowds")
    blocks = sized.groupBy("crowd").agg(F.ceil(F.sum(F.size("shingles")) / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("set_id"), "blocks").cast("int")
    pairs = (sized.join(blocks, "crowd").withColumn("own", own)
             .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("crowd", F.least("own", "with").alias("i"), F.greatest("own", "with").alias("j"),
                     "set_id", "shingles"))
    return pairs.groupBy("crowd", "i", "j").applyInPandas(
        lambda rows: _links_in_block(rows), "a long, b long")


def distinct_sets(sets: DataFrame) -> DataFrame:
    """One row of ``set_id``, ``n``, ``reach`` and ``prefix`` for each set; only sets that came repeatedly are shuffled."""
    rows = sets.where("set_id is not null").select("set_id", "n", "reach", "prefix")
    repeated = rows.groupBy("set_id").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1").select("set_id")
    repeated = broadcast_if_small(materialize(repeated, "repeated-sets"), FEW_IDS)
    return rows.join(repeated, "set_id", "left_anti").union(
        rows.join(repeated, "set_id", "left_semi").dropDuplicates(["set_id"]))


def similar_sets(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between set IDs that connect all sets which overlap enough, directly or in steps."""
    # Every prefix shingle is shuffled once, and that once per set and not per document.
    published = distinct_sets(sets).select("set_id", "n", "reach", F.explode("prefix").alias("shingle"))
    holders = Window.partitionBy("shingle")
    postings = published.withColumns({"sets": F.count(F.lit(1)).over(holders), "least": F.min("set_id").over(holders)})
    postings = materialize(postings.where("sets > 1"), "postings")

    in_crowd = postings.where(F.col("sets") > CROWD)
    crowds = materialize(components(in_crowd.select("set_id", "least"))
                         .select(F.col("id").alias("set_id"), F.col("component").alias("crowd")), "crowd-members")
    frequent = in_crowd.groupBy("set_id").agg(F.count(F.lit(1)).alias("frequent"))
    known = materialize(frequent.join(crowds, "set_id", "left"), "crowd-counts")

    few = postings.where(F.col("sets") <= CROWD).select("shingle", "set_id", "n", "reach")
    other = few.select("shingle", *[F.col(c).alias(f"other_{c}") for c in ("set_id", "n", "reach")])
    sizes_fit = 4 * F.least("n", "other_n") >= 3 * F.greatest("n", "other_n")
    met = (few.join(other, "shingle").where((F.col("set_id") < F.col("other_set_id")) & sizes_fit)
           .groupBy("set_id", "other_set_id").agg(
               F.count(F.lit(1)).alias("shared"), *[F.first(c).alias(c) for c in ("n", "reach", "other_n", "other_reach")]))
    met = (met.join(known, "set_id", "left")
           .join(known.select(*[F.col(c).alias(f"other_{c}") for c in known.columns]), "other_set_id", "left"))
    # What lies beyond the prefixes can add at most the longer reach; the rest must be shared in the prefixes.
    asked = F.ceil(3 * (F.col("n") + F.col("other_n")) / 7) - F.greatest("reach", "other_reach")
    possible = F.col("shared") + F.least(F.coalesce("frequent", F.lit(0)), F.coalesce("other_frequent", F.lit(0)))
    apart = F.coalesce(F.col("crowd") != F.col("other_crowd"), F.lit(True))
    pairs = materialize(met.where((possible >= asked) & apart).select("set_id", "other_set_id", "n", "other_n"), "pairs")

    wanted = pairs.select("set_id").union(pairs.select("other_set_id")).union(crowds.select("set_id")).distinct()
    shingles = materialize(shingles_of(docs, sets, wanted), "shingle-sets")
    both = (pairs.join(shingles, "set_id")
            .join(shingles.select(F.col("set_id").alias("other_set_id"), F.col("shingles").alias("others")),
                  "other_set_id"))
    links = both.where(_overlaps(F.size(F.array_intersect("shingles", "others")), F.col("n"), F.col("other_n")))
    return links.select(F.col("set_id").alias("a"), F.col("other_set_id").alias("b")).union(
        crowd_links(crowds, shingles))


def group_near_copies(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, its key, ``n_shingles``, ``component_id`` and ``component``.

    ``component_id`` is the least document ID that links of similarity reach,
    itself included. Documents without words are linked with nothing. Rows without
    a document ID take part; their ``component_id`` is null only if all IDs of the group are.
    ``component`` tells groups apart even where document IDs repeat or are null; it is null for
    documents without words.
    """
    sets = materialize(describe_sets(docs), "sets")
    joined = components(similar_sets(docs, sets))
    groups = (sets.where("set_id is not null").groupBy("set_id")
              .agg(F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("copies"))
              .join(joined.withColumnRenamed("id", "set_id"), "set_id", "left")
              .where("copies > 1 or component is not null")
              .withColumn("component", F.coalesce("component", "set_id")))
    groups = materialize(groups, "groups")
    least = groups.groupBy("component").agg(F.min("least").alias("component_id"))
    named = broadcast_if_small(materialize(groups.join(least, "component").select("set_id", "component", "component_id"), "named"))
    return sets.join(named, "set_id", "left").select(
        "doc_id", "key_id", "key_text", F.col("n").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"), F.coalesce("component", "set_id").alias("component"))
