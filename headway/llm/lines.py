"""Removes lines that repeat across a corpus, exactly or with a few characters changed.

Near copies are found by an edit join. A line is cut into one segment more than
the edits allowed, so any line within that distance contains at least one
segment unchanged, at nearly the same place. Equal segments give the
candidates; the edit distance, computed inside a band as wide as the edits
allowed, decides.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.llm.text import join_on_key, let, text_key
from headway.session import broadcast_if_small, materialize

#: Edits (insertions, deletions, substitutions of a character) up to which lines count as copies.
MAX_EDITS = 2
#: Shorter lines count as copies only if they are equal: a few edits can turn one into quite another.
MIN_CHARS = 20
#: Lines that share a segment are compared in parts of this size, each part with all of them.
PART = 5_000
#: Where a line stands; the least place of equal lines is the one that stays.
PLACE = ("key_id", "key_text", "line_no")


def segment_keys(line: Column, max_edits: int) -> Column:
    """The keys by which a line meets its near copies: an array of structs with ``key`` and ``own``.

    As the shorter of two lines it is found by its own segments (``own``). As the
    longer one it probes, for each possible shorter length, the substrings that can be an
    unchanged segment of a line of that length. Edits before and after a segment
    add up to ``max_edits`` at most, which bounds how far it can have moved.

    ``line`` is in UTF-32: with four bytes to a character, cutting needs no scan.
    """
    pieces = max_edits + 1
    keys = []
    for fewer in range(max_edits + 1):
        length = F.shiftright(F.octet_length(line), 2) - fewer
        size = F.floor(length / pieces).cast("int")
        for i in range(pieces):
            start = size * i
            width = size if i < max_edits else length - start
            first = max(-i, fewer - (max_edits - i))
            last = min(i, fewer + (max_edits - i))
            for moved in range(first, last + 1):
                key = F.xxhash64(length, F.lit(i), F.substr(line, (start + moved) * 4 + 1, width * 4))
                keys.append(F.struct(key.alias("key"), F.lit(fewer == 0 and moved == 0).alias("own")))
    return F.array(*keys)


def written_lines(docs: DataFrame) -> DataFrame:
    """The lines that are not blank, without surrounding white space, with their place and hash."""
    lines = docs.select(*text_key(), F.posexplode(F.split("text", "\n")).alias("line_no", "raw"))
    line = F.btrim("raw", F.lit(" \t\r\x0b\x0c"))
    return (lines.select("key_id", "key_text", "line_no", line.alias("line"))
            .where("line <> ''").withColumn("hash", F.xxhash64("line")))


def lines_that_meet(places: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines that share a segment with another line: one row per line and shared ``key``.

    ``places`` has the keys of each line (null if it is too short), ``lines`` its text. The keys that
    different lines share come first. They are few, and counting them combines copies of
    a line before the shuffle, however frequent it is. The result has each line once per
    key, with its text, ``first`` place, and ``parts``, into which the lines of a frequent key are split.
    """
    keyed = places.where("keys is not null").select("hash", F.inline("keys"))
    shared = keyed.groupBy("key").agg(F.min("hash").alias("a"), F.max("hash").alias("b")).where("a <> b")
    shared = broadcast_if_small(materialize(shared.select("key"), "shared-segments"))
    met = materialize(keyed.join(shared, "key", "left_semi").distinct(), "met-segments")
    hashes = broadcast_if_small(materialize(met.select("hash").distinct(), "met-lines"))
    texts = materialize(lines.join(hashes, "hash", "left_semi").groupBy("hash", "line").agg(F.min(F.struct(*PLACE)).alias("first")),
                        "line-texts")
    crowded = met.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / PART).cast("int").alias("parts")).where("parts > 1")
    crowded = broadcast_if_small(materialize(crowded, "crowded-segments"))
    return materialize(met.join(crowded, "key", "left").join(texts, "hash").select(
        "key", "own", "hash", "line", "first", F.coalesce("parts", F.lit(1)).alias("parts"), F.lit(True).alias("open")),
        "meeting-lines")


def earlier_copies(rows: DataFrame, max_edits: int) -> DataFrame:
    """For each open line that has any, one earlier line within ``max_edits`` edits: ``hash`` and ``earlier``.

    A line that is settled is preferred, then the earliest. Only this one leaves a task, so lines
    that are all alike but for a number give as many rows as there are lines, not pairs.
    """
    short = rows.where("own").withColumn("part", F.pmod("hash", "parts").cast("int")).alias("l")
    long = rows.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).alias("r")
    l_later = F.col("l.first") > F.col("r.first")
    # Lines of equal length that share a segment in place meet twice; once is enough.
    close = short.join(long, (
        (F.col("l.key") == F.col("r.key")) & (F.col("l.part") == F.col("r.part")) & (F.col("l.hash") != F.col("r.hash"))
        & (~F.col("r.own") | l_later) & F.when(l_later, F.col("l.open")).otherwise(F.col("r.open"))
        & (F.levenshtein(F.col("l.line"), F.col("r.line"), max_edits) >= 0)))
    one, two = [F.struct(f"{side}.open", f"{side}.first", f"{side}.hash") for side in "lr"]
    return (close.select(F.when(l_later, F.col("l.hash")).otherwise(F.col("r.hash")).alias("hash"),
                         F.when(l_later, two).otherwise(one).alias("earlier"))
            .groupBy("hash").agg(F.min("earlier")["hash"].alias("earlier")))


def copies_of_kept(rows: DataFrame, max_edits: int) -> DataFrame:
    """The lines within reach of an earlier line that stays, as ``hash``; ``rows`` as from ``lines_that_meet``.

    A line that only resembles a removed line stays, so nothing is lost over a chain of small
    edits. Each round settles the lines whose earlier copy is settled. The others look again among what is left.
    """
    removed = []
    while True:
        found = materialize(earlier_copies(rows, max_edits), "earlier-lines")
        gone = materialize(found.join(found.select(F.col("hash").alias("earlier")), "earlier", "left_anti")
                           .select("hash"), "line-copies")
        removed.append(gone)
        waiting = materialize(found.join(gone, "hash", "left_anti").select("hash", F.lit(True).alias("waits")), "open-lines")
        if waiting.isEmpty():
            return reduce(DataFrame.union, removed)
        keys = rows.join(waiting, "hash", "left_semi").select("key").distinct()
        rows = materialize(rows.join(gone, "hash", "left_anti").join(keys, "key", "left_semi").join(waiting, "hash", "left")
                           .withColumn("open", F.col("waits").isNotNull()).drop("waits"), "meeting-lines")


def repeated_lines(docs: DataFrame, max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """The lines to remove: ``key_id``, ``key_text`` (see ``text_key``) and ``line_numbers`` per document.

    A line goes if an equal line, or a staying one within ``max_edits`` edits, comes first in
    the order of document ID and line number. Edits are allowed in lines of ``min_chars`` or more.
    """
    texts = written_lines(docs)
    wide = texts.withColumn("wide", F.encode("line", "UTF-32"))
    keys = F.when(F.length("line") >= min_chars, segment_keys(F.col("wide"), max_edits))
    lines = materialize(wide.select("key_id", "key_text", "line_no", "hash", keys.alias("keys")), "line-places")
    later = copies_of_kept(lines_that_meet(lines, texts), max_edits).select("hash", F.lit(True).alias("later"))
    decided = (lines.groupBy("hash").agg(F.min(F.struct(*PLACE)).alias("first"), F.count(F.lit(1)).alias("copies"))
               .join(later, "hash", "left").where("copies > 1 or later").drop("copies"))
    decided = broadcast_if_small(materialize(decided, "line-decisions"))
    return (lines.join(decided, "hash").where(F.col("later").isNotNull() | (F.struct(*PLACE) != F.col("first")))
            .groupBy("key_id", "key_text").agg(F.collect_set("line_no").alias("line_numbers")))


def remove_repeated_lines(docs: DataFrame, max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """All rows of ``docs`` as ``row``, with ``clean_text``, ``n_lines``, ``n_removed`` and ``emptied``.

    ``emptied`` marks documents of which no word is left though they had some:
    all they held stands in earlier documents. Null texts stay null and have no
    lines. Repeated copies of a whole row are treated alike.
    """
    removed = broadcast_if_small(materialize(repeated_lines(docs, max_edits, min_chars), "removed-lines"))
    keyed = docs.select(F.struct(*docs.columns).alias("row"), *text_key())
    lines = F.split("row.text", "\n")
    left = let(lines, lambda rows: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(rows) - 1), F.col("line_numbers")),
        lambda i: F.get(rows, i)), "\n"))
    clean = F.when(F.col("line_numbers").isNull(), F.col("row.text")).otherwise(left)
    return join_on_key(keyed, removed, "left").select(
        "row", clean.alias("clean_text"),
        F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("line_numbers"), F.lit(0)).cast("long").alias("n_removed"),
        (F.col("line_numbers").isNotNull() & (F.btrim(clean, F.lit(" \t\n\r\x0b\x0c")) == "")).alias("emptied"))
