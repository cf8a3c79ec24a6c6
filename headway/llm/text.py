"""Column expressions over whole texts, shared by the corpus operators. All run inside the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Separators between words: the space and the ASCII control characters from tab to carriage return.
SPACES = r"[\x20\x09-\x0D]+"
#: Separators that leave runs of lower-case ASCII letters, digits and everything beyond ASCII; fold the text first.
NON_ALPHANUMERIC = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once.

    The optimizer may otherwise copy the expression to every place that uses
    it, inside the lambda of a higher-order function also once per element.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column, separators: str = SPACES) -> Column:
    """The words of a text in order; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def ascii_folded(text: Column) -> Column:
    """The text with A-Z in lower case and nothing else merged, for comparing words.

    Each UTF-8 byte becomes one character before ``lower`` runs, so letters
    beyond ASCII keep distinct forms. The result is only for equality tests.
    """
    return F.lower(F.decode(F.coalesce(text, F.lit("")).cast("binary"), "ISO-8859-1"))


def word_hashes(text: Column, separators: str = SPACES) -> Column:
    """64-bit hashes of the case-folded words, in order."""
    return F.transform(words(ascii_folded(text), separators), lambda w: F.xxhash64(w))


def gram_hashes(hashes: Column, k: int) -> Column:
    """Hashes of all runs of ``k`` consecutive elements; empty if there are fewer."""
    def runs(h: Column) -> Column:
        starts = F.slice(h, F.lit(1), F.greatest(F.size(h) - (k - 1), F.lit(0)))
        return F.transform(starts, lambda x, i: F.xxhash64(x, *[F.get(h, i + j) for j in range(1, k)]))

    return let(hashes, runs)


def text_key() -> list[Column]:
    """Columns that tell rows of a document table apart even where ``doc_id`` repeats or is null."""
    return [F.col("doc_id").alias("key_id"), F.xxhash64("text").alias("key_text")]


def join_on_key(rows: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Joins keyed document rows with results per key; a null ``doc_id`` matches itself."""
    found = found.withColumnsRenamed({"key_id": "found_id", "key_text": "found_text"})
    same = F.col("key_id").eqNullSafe(F.col("found_id")) & F.col("key_text").eqNullSafe(F.col("found_text"))
    return rows.join(found, same, how).drop("found_id", "found_text")
