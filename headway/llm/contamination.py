"""Finds benchmark passages in a corpus by winnowed fingerprints, then measures every hit exactly.

Winnowing keeps, of each run of neighbouring word grams, the one with the
smallest hash. Two texts that share ``WINDOW`` words in a row share all grams of
that run and so keep the same one: comparing only the kept grams finds every
shared window. The documents found this way, and only those, are then
compared window by window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.llm.text import NON_ALPHANUMERIC, ascii_folded, gram_hashes, join_on_key, let, text_key, word_hashes, words
from headway.session import broadcast_if_small, materialize

#: Consecutive words that count as a shared passage.
WINDOW = 13
#: Words per fingerprinted gram. ``WINDOW - GRAM + 1 = 8`` grams lie in one window.
GRAM = 6


def _pairwise_least(grams: Column, distance: int) -> Column:
    """For each position the smaller of this value and the one ``distance`` later; shorter by ``distance``."""
    return let(grams, lambda g: F.transform(
        F.slice(g, F.lit(1), F.greatest(F.size(g) - distance, F.lit(0))),
        lambda x, i: F.least(x, F.get(g, i + distance))))


def fingerprints(hashes: Column) -> Column:
    """The smallest gram hash of each window, without repetition; empty for texts shorter than a window."""
    least = gram_hashes(hashes, GRAM)
    for distance in (1, 2, 4):
        least = _pairwise_least(least, distance)
    return F.array_distinct(least)


def _windows(hashes: Column, length: int) -> Column:
    """All runs of ``length`` words: an array of structs with length, start (from 0) and hash."""
    starts = F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - (length - 1), F.lit(0)))
    return F.transform(starts, lambda _, i: F.struct(
        F.lit(length).alias("length"), i.alias("start"),
        F.xxhash64(F.slice(hashes, i + 1, F.lit(length))).alias("window")))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """One row per distinct window of the benchmark: ``length``, ``window`` (hash), ``words``, ``items``.

    An item shorter than ``WINDOW`` is one window of its own length. Items without
    words are left out. An item without an ID counts, but can't be listed.
    """
    item = benchmark.select(
        F.col("item_id").cast("string").alias("item_id"),
        word_hashes(F.col("text"), NON_ALPHANUMERIC).alias("h")).where(F.size("h") > 0)
    length = F.least(F.size("h"), F.lit(WINDOW))
    runs = F.transform(F.sequence(F.lit(1), F.size("h") - length + 1), lambda i: F.slice("h", i, length))
    return (item.select("item_id", length.alias("length"), F.explode(runs).alias("words"))
            .groupBy("length", F.xxhash64("words").alias("window"))
            .agg(F.first("words").alias("words"), F.collect_set("item_id").alias("items")))


def _marks(hashes: Column, short_lengths: list[int]) -> Column:
    """What two texts are first compared by: fingerprints, and every run as long as a short benchmark item."""
    return F.array_distinct(F.concat(fingerprints(hashes), *[
        F.transform(_windows(hashes, n), lambda w: w["window"]) for n in short_lengths]))


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document that shares a window with the benchmark.

    Columns: ``key_id`` and ``key_text`` (see ``text_key``), ``n_hit`` (words inside
    any shared window), ``items`` (IDs of the items concerned) and ``spans`` (start
    and end of each shared stretch, in words). Repeated copies of a row give one
    result row. Documents and benchmark may be empty; null texts have no words.
    """
    windows = materialize(benchmark_windows(benchmark), "benchmark-windows")
    lengths = sorted(row[0] for row in windows.select("length").distinct().collect())
    short = [n for n in lengths if n < WINDOW]

    marks = windows.select(F.explode(_marks(F.col("words"), short)).alias("mark")).distinct()
    marks = broadcast_if_small(materialize(marks, "benchmark-marks"))
    suspects = docs.select(*text_key(), F.explode(let(
        word_hashes(F.col("text"), NON_ALPHANUMERIC), lambda h: _marks(h, short))).alias("mark"))
    suspects = suspects.join(marks, "mark", "left_semi").select("key_id", "key_text").distinct()
    suspects = broadcast_if_small(materialize(suspects, "suspects"))

    runs = let(word_hashes(F.col("text"), NON_ALPHANUMERIC),
               lambda h: F.concat(*[_windows(h, n) for n in lengths or [WINDOW]]))
    hits = (join_on_key(docs.select("text", *text_key()), suspects, "left_semi")
            .select("key_id", "key_text", F.inline(runs))
            .join(broadcast_if_small(windows.drop("words")), ["length", "window"])
            .select("key_id", "key_text", "start", (F.col("start") + F.col("length")).alias("end"), "items"))

    in_document = Window.partitionBy("key_id", "key_text").orderBy("start", "end")
    reached = F.max("end").over(in_document.rowsBetween(Window.unboundedPreceding, -1))
    stretches = (hits.withColumn("opens", (F.col("start") > F.coalesce(reached, F.lit(-1))).cast("int"))
                 .withColumn("stretch", F.sum("opens").over(in_document))
                 .groupBy("key_id", "key_text", "stretch")
                 .agg(F.min("start").alias("start"), F.max("end").alias("end"),
                      F.array_distinct(F.flatten(F.collect_set("items"))).alias("items")))
    return stretches.groupBy("key_id", "key_text").agg(
        F.sum(F.col("end") - F.col("start")).alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))


def measure_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """All rows of ``docs`` with ``n_words``, ``n_hit``, ``items``, ``spans`` and ``contaminated``.

    A document is contaminated if at least a twentieth of its words lie in shared windows.
    """
    found = broadcast_if_small(materialize(find_contamination(docs, benchmark), "contamination"))
    keyed = docs.select(F.struct(*docs.columns).alias("row"), *text_key(),
                        F.size(words(ascii_folded(F.col("text")), NON_ALPHANUMERIC)).cast("long").alias("n_words"))
    hit = F.coalesce(F.col("n_hit"), F.lit(0)).cast("long")
    return join_on_key(keyed, found, "left").select(
        "row", "n_words", hit.alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        "spans", ((hit > 0) & (20 * hit >= F.col("n_words"))).alias("contaminated"))
