"""Finds the documents in flat token files that have no index, by their end-of-document tokens.

A token file is nothing but token IDs, two or four bytes each, with a separator
after every document. Files are read in blocks, all at once. A block knows where
its separators are but not where its first document began; a running maximum over
the blocks before it supplies that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headway.session import materialize

#: Tokens that a task reads at once.
BLOCK = 1 << 21


def open_files(uri: str) -> tuple[FileSystem, str]:
    """The file system and path of a URI as Spark writes it: ``file:/`` with one slash, and ``s3a`` for S3."""
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = f"file://{uri.removeprefix('file:')}"
    return FileSystem.from_uri(f"s3://{uri.removeprefix('s3a://')}" if uri.startswith("s3a://") else uri)


def find_separators(spark: SparkSession, folder: str, separator: int, width: int = 2, block: int = BLOCK) -> DataFrame:
    """Per block of each file: ``path``, ``tokens`` (of the file), ``first`` (token of the block) and ``ends``.

    ``ends`` lists the places of the separators in the file. Bytes after the last whole token are ignored.
    """
    files = spark.read.format("binaryFile").load(folder).select(
        "path", F.floor(F.col("length") / width).cast("long").alias("tokens")).where("tokens > 0")
    blocks = files.select("path", "tokens", F.explode(F.sequence(
        F.lit(0).cast("long"), F.col("tokens") - 1, F.lit(block).cast("long"))).alias("first"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (path, tokens, first) in enumerate(zip(*[column.to_pylist() for column in batch.columns])):
                system, name = open_files(path)
                with system.open_input_file(name) as file:
                    data = file.read_at(min(block, tokens - first) * width, first * width)
                ends = first + np.flatnonzero(np.frombuffer(data, f"<u{width}") == separator)
                yield pa.RecordBatch.from_arrays(
                    [*[column.slice(i, 1) for column in batch.columns], pa.array([ends], pa.list_(pa.int64()))],
                    ["path", "tokens", "first", "ends"])

    spread = blocks.repartition("path", "first")
    return spread.mapInArrow(scan, "path string, tokens long, first long, ends array<long>")


def count_document_tokens(spark: SparkSession, folder: str, separator: int, width: int = 2,
                          block: int = BLOCK) -> DataFrame:
    """One row per document: ``path``, ``document`` (from 0 in its file), ``start``, ``n_tokens``, ``closed``.

    Counts leave out the separator. Two separators in a row enclose an empty
    document. Tokens after the last separator are a document that is not ``closed``.
    Empty files have none.
    """
    found = materialize(find_separators(spark, folder, separator, width, block), "separators")
    before = Window.partitionBy("path").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    carried = found.select("path", "first", F.size("ends").alias("n"), F.array_max("ends").alias("last")).select(
        "path", "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents_before"),
        F.coalesce(F.max("last").over(before), F.lit(-1)).alias("end_before"))
    last_end = F.coalesce(F.array_max("ends"), "end_before")
    is_open = (F.col("first") + block >= F.col("tokens")) & (last_end < F.col("tokens") - 1)
    whole = found.join(carried, ["path", "first"]).select(
        "path", "tokens", "documents_before",
        F.concat(F.array("end_before"), "ends", F.when(is_open, F.array("tokens")).otherwise(
            F.array().cast("array<long>"))).alias("ends"))
    documents = F.arrays_zip(F.slice("ends", F.lit(1), F.size("ends") - 1).alias("before"),
                             F.slice("ends", F.lit(2), F.size("ends") - 1).alias("end"))
    return whole.select("path", "tokens", "documents_before", F.posexplode(documents).alias("i", "d")).select(
        "path", (F.col("documents_before") + F.col("i")).alias("document"), (F.col("d.before") + 1).alias("start"),
        (F.col("d.end") - F.col("d.before") - 1).alias("n_tokens"), (F.col("d.end") < F.col("tokens")).alias("closed"))
