"""Timetables as agencies publish them: zip archives that hold one CSV file per table.

Archives are read in the layout of Spark's ``binaryFile`` source, so each is opened on the
executor that reads it. Columns are bound by their names in the header line. Cells stay as
they were written until they are cast to the type of their column.
"""

from __future__ import annotations

import csv
import io
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from headway.sources import schemas
from headway.sources.tables import TIMETABLE_TABLES

#: The table that each file of an archive fills.
FILES = {f"{table.removeprefix('timetable_')}.txt": table for table in TIMETABLE_TABLES if table != "timetable_fetches"}
ROWS_PER_BATCH = 20_000
#: A file's data rows have ``cells``. A row without cells says that the file is there; one without table ends the archive.
CELLS = ("archive string, schedule_digest string, published_at timestamp, table_name string, cells array<string>, "
         "problem string")
NOT_READABLE = (zipfile.BadZipFile, zipfile.LargeZipFile, EOFError, OSError, ValueError, RuntimeError,
                NotImplementedError, csv.Error, zipfile.zlib.error)


def columns_of(table: str) -> StructType:
    """A table's columns as they stand in its file."""
    return StructType([f for f in StructType.fromDDL(schemas.TABLES[table]) if f.name != "schedule_digest"])


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The zip archives in a folder, with their bytes."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(folder)


def _file_rows(member: io.BufferedIOBase, names: list[str]) -> Iterator[list[str | None]]:
    """The cells of each line in the order of ``names``; empty and missing cells are null."""
    csv.field_size_limit(1 << 30)
    lines = csv.reader(io.TextIOWrapper(member, encoding="utf-8-sig", newline=""), strict=True)
    header = {name.strip(): at for at, name in enumerate(next(lines, []))}
    places = [header.get(name) for name in names]
    for line in lines:
        if line:
            yield [(line[at] or None) if at is not None and at < len(line) else None for at in places]


def archive_cells(files: DataFrame) -> DataFrame:
    """The rows of all known files in every archive, as text.

    ``schedule_digest`` is the version's name, the first 6 hex digits of the archive's
    SHA-256. An archive ends with a row that has no table. If it can't be read to its end, this
    row names the ``problem``, and what came before it is to be left out.
    """
    columns = {file: columns_of(table).names for file, table in FILES.items()}
    from pyspark.sql.pandas.types import to_arrow_schema
    arrow = to_arrow_schema(StructType.fromDDL(CELLS))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                archive, digest, published, content = (c[0] for c in batch.slice(i, 1).to_pydict().values())

                def rows(table: str | None, cells: list, problem: str | None = None) -> pa.RecordBatch:
                    n = len(cells)
                    return pa.RecordBatch.from_arrays(
                        [pa.array(values, field.type) for values, field in zip(
                            ([archive] * n, [digest] * n, [published] * n, [table] * n, cells, [problem] * n), arrow)],
                        schema=arrow)

                problem = None
                try:
                    with zipfile.ZipFile(io.BytesIO(content)) as opened:
                        for path in opened.namelist():
                            file = path.rsplit("/", 1)[-1]
                            if file not in FILES:
                                continue
                            yield rows(FILES[file], [None])
                            part: list = []
                            with opened.open(path) as member:
                                for cells in _file_rows(member, columns[file]):
                                    part.append(cells)
                                    if len(part) == ROWS_PER_BATCH:
                                        yield rows(FILES[file], part)
                                        part = []
                            yield rows(FILES[file], part)
                except NOT_READABLE as exc:
                    problem = f"{type(exc).__name__}: {exc}"
                yield rows(None, [None], problem)

    name = F.regexp_extract("path", r"([^/]*?)(\.zip)?$", 1)
    return files.select(name.alias("archive"), F.substring(F.sha2("content", 256), 1, 6).alias("digest"),
                        F.col("modificationTime").alias("published_at"), "content").mapInArrow(read, CELLS)


def typed_rows(cells: DataFrame, table: str) -> DataFrame:
    """A table's rows with the types of its columns, and the ``archive`` they came from. What a type can't hold becomes null."""
    rows = cells.where((F.col("table_name") == table) & F.col("cells").isNotNull())
    return rows.select("archive", "schedule_digest", *[
        F.get("cells", F.lit(i)).try_cast(field.dataType).alias(field.name) for i, field in enumerate(columns_of(table))])


def column_report(tables: dict[str, DataFrame], present: DataFrame) -> DataFrame:
    """What each file of each archive brought, column by column.

    ``tables`` are typed rows with their ``archive``; ``present`` lists the files that were there
    (``archive``, ``table_name``). Numbers compare as numbers, text by code point.
    """
    reports = []
    for table, rows in tables.items():
        fields = columns_of(table)
        summary = rows.groupBy("archive").agg(F.count(F.lit(1)).alias("row_count"), *[
            F.struct(F.lit(f.name).alias("column_name"), F.count(f.name).alias("filled"),
                     F.count_distinct(f.name).alias("distinct_values"), F.min(f.name).cast("string").alias("min_value"),
                     F.max(f.name).cast("string").alias("max_value")).alias(f"c{i}") for i, f in enumerate(fields)])
        none = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.lit(0).cast("long").alias("filled"),
                                  F.lit(0).cast("long").alias("distinct_values"), F.lit(None).cast("string").alias("min_value"),
                                  F.lit(None).cast("string").alias("max_value")) for f in fields])
        found = summary.select("archive", "row_count", F.array(*[f"c{i}" for i in range(len(fields))]).alias("found"))
        reports.append(present.where(F.col("table_name") == table).join(found, "archive", "left").select(
            "archive", "table_name", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
            F.inline(F.coalesce("found", none))))
    result = reports[0]
    for report in reports[1:]:
        result = result.unionByName(report)
    return result.select("archive", "table_name", "column_name", "row_count", "filled", "distinct_values", "min_value",
                         "max_value")
