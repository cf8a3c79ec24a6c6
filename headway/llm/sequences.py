"""Packs documents into training sequences of fixed length by bounded-space best fit.

Every piece goes into the open sequence with the least room that still takes it. A
bitset has a bit for each amount of free room that some open sequence has, so one
shift and one lowest bit find the place. The number of open sequences is fixed; where
a further one is needed, the fullest is closed.

Each task packs its own rows. Sequences that are still open when it ends are undone, and
their pieces are packed again in fewer tasks, down to one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.session import materialize

LENGTH, OPEN_SEQUENCES = 2048, 4096
#: Rows that a task packs at least, if there are as many, and the room (a share of the length) that counts as full at its end.
TASK_ROWS, SPARE = 50_000, 1 / 256
#: Words whose token IDs a worker remembers before it starts afresh (about 300 MB), and the longest of them in characters.
REMEMBERED, LONGEST_REMEMBERED = 1_500_000, 64


class OpenSequences:
    """Open sequences by the room they have left."""

    def __init__(self, length: int, limit: int):
        self.length, self.limit = length, limit
        self.by_room: list[list[int]] = [[] for _ in range(length + 1)]
        self.rooms = self.count = self.opened = 0

    def _take(self, room: int) -> int:
        number = self.by_room[room].pop()
        if not self.by_room[room]:
            self.rooms ^= 1 << room
        self.count -= 1
        return number

    def put(self, size: int) -> tuple[int, int]:
        """Places a piece; returns the number of its sequence and the offset in it."""
        fitting = self.rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            number = self._take(room)
        else:
            if self.count == self.limit:
                self._take((self.rooms & -self.rooms).bit_length() - 1)
            number, room = self.opened, self.length
            self.opened += 1
        if room > size:
            self.by_room[room - size].append(number)
            self.rooms |= 1 << (room - size)
            self.count += 1
        return number, self.length - room

    def still_open(self, least_room: int = 1) -> list[int]:
        return [number for numbers in self.by_room[least_room:] for number in numbers]


def _pack_rows(length: int, limit: int, first_id: int, last: bool):
    """A function that packs the rows (row, size) of one task. Rows of sequences left open get no place unless ``last``."""
    def emit(rows: pa.Table, done: np.ndarray, base: int, placed: bool = True) -> Iterator[pa.RecordBatch]:
        part = rows.filter(pa.array(done))
        numbers = pc.add(part["sequence_id"], base)
        if not placed:
            numbers = pa.nulls(len(part), pa.int64())
        yield from part.set_column(2, "sequence_id", numbers).to_batches()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = first_id + (TaskContext.get().partitionId() << 32)
        sequences, held = OpenSequences(length, limit), None
        for batch in batches:
            for start in range(0, batch.num_rows, limit):
                run = batch.slice(start, limit)
                sizes = run.column(1).to_numpy()
                places = np.empty((len(sizes), 2), dtype=np.int64)
                # Large pieces first: the small ones then fill the room that is left.
                for at in np.argsort(-sizes, kind="stable").tolist():
                    places[at] = sequences.put(int(sizes[at]))
                rows = pa.Table.from_arrays([run.column(0), run.column(1), pa.array(places[:, 0]), pa.array(places[:, 1])],
                                            ["row", "size", "sequence_id", "offset"])
                rows = rows if held is None else pa.concat_tables([held, rows])
                waits = np.isin(rows["sequence_id"].to_numpy(), sequences.still_open())
                yield from emit(rows, ~waits, base)
                held = rows.filter(pa.array(waits)).combine_chunks()
        if held is not None:
            undone = np.isin(held["sequence_id"].to_numpy(),
                             [] if last else sequences.still_open(1 + int(length * SPARE)))
            yield from emit(held, ~undone, base)
            yield from emit(held, undone, base, placed=False)

    return pack


def pack(pieces: DataFrame, size: str = "length", length: int = LENGTH, open_sequences: int = OPEN_SEQUENCES) -> DataFrame:
    """Every row of ``pieces`` as ``row``, with the ``sequence_id`` and ``offset`` of its place.

    ``size`` names the column with a piece's number of tokens, at most ``length``; a null
    counts as 0. Places in a sequence follow each other without gaps. Repeated rows each
    get a place; an empty table gives an empty result.
    """
    rest = materialize(pieces.select(F.struct(*pieces.columns).alias("row"),
                                     F.coalesce(F.col(size), F.lit(0)).cast("int").alias("size")), "pieces")
    schema = rest.schema.add("sequence_id", "long").add("offset", "long")
    tasks, rounds = None, []
    while tasks != 1:
        needed = -(-rest.count() // TASK_ROWS)
        tasks = max(1, needed if tasks is None else min(needed, tasks // 4))
        packed = materialize(rest.coalesce(tasks).mapInArrow(
            _pack_rows(length, open_sequences, len(rounds) << 56, tasks == 1), schema), "packed-pieces")
        rounds.append(packed.where(F.col("sequence_id").isNotNull()))
        rest = packed.where(F.col("sequence_id").isNull()).select("row", "size")
    result = rounds[0]
    for further in rounds[1:]:
        result = result.unionByName(further)
    return result.select("row", "sequence_id", "offset")


class _Words(dict):
    """Token IDs of words as packed 32-bit numbers, filled as they are asked for."""

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer)

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        if len(word) <= LONGEST_REMEMBERED:
            self[word] = ids
        return ids


@lru_cache(maxsize=1)
def _worker_words(tokenizer: str) -> _Words:
    return _Words(tokenizer)


def cut_documents(docs: DataFrame, tokenizer: str, length: int = LENGTH, end_id: int = 0,
                  carried: list[Column] | None = None) -> DataFrame:
    """The token IDs of every whole text and an end ID, in pieces of at most ``length`` tokens.

    ``tokenizer`` is the content of a tokenizer's JSON file. It must drop white space and
    cut there, since texts are encoded word by word and frequent words only once. Gives
    ``row`` (all columns of ``docs`` but the text, or those ``carried``), ``piece`` from 0, ``start`` (tokens
    before it), ``length`` and ``ids``, packed as little-endian 32-bit numbers. A null text
    counts as empty and has the end ID only.
    """
    end = np.array([end_id], "<u4").tobytes()

    @F.arrow_udf("array<binary>")
    def encode(texts: pa.Array) -> pa.Array:
        words, out = _worker_words(tokenizer), []
        for text in texts:
            if len(words) >= REMEMBERED:
                words.clear()
            parts = (text.as_py() or "").replace("\n", " ").split(" ")
            ids = b"".join(map(words.__getitem__, parts)) + end
            out.append([ids[at:at + 4 * length] for at in range(0, len(ids), 4 * length)])
        return pa.array(out, pa.list_(pa.binary()))

    rest = [c for c in docs.columns if c != "text"]
    cut = docs.select(F.struct(*(carried or rest)).alias("row"),
                      F.posexplode(encode.asNondeterministic()(F.col("text"))).alias("piece", "ids"))
    return cut.select("row", "piece", (F.col("piece").cast("long") * length).alias("start"),
                      (F.octet_length("ids") / 4).cast("long").alias("length"), "ids")
