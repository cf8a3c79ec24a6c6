"""Mines hard negatives: vectors of another label that score nearly as high as an anchor's positives.

Anchors are grouped in clusters of similar direction. For all anchors of a cluster one list of
candidates is sorted once, by an upper bound on the cosine that any member can reach: the
candidate's angle to the cluster's centre less the widest angle of a member. Every member walks
this list and stops where the bound proves that nothing further down can enter its result.

Candidates are dealt into chunks and anchors into blocks of bounded size. A task holds one block
and one chunk, and the best of all chunks are merged at the end.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.llm.vectors import matrix, whole_vector
from headway.session import materialize

DIMENSIONS, SCALE = 64, 256
#: Chunks of candidates at least, and the rows that a chunk of candidates and a block of anchors hold at most (about).
CHUNKS, CHUNK_ROWS, BLOCK_ROWS = 128, 250_000, 50_000
#: Anchors that the cluster centres are fitted on, anchors per centre at least, and centres at most.
SAMPLE, MEMBERS, CENTRES = 4_000, 16, 32
#: Candidates that a member takes from the list at a time, and room for rounding in a cosine.
STRIDE, ROUNDING = 512, 1e-9
NO_ID = np.iinfo(np.int64).max

FOUND = "anchor_id long, slot int, found_id long, score long"


def _unit(vectors: np.ndarray) -> np.ndarray:
    lengths = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return vectors / np.where(lengths > 0, lengths, 1)


def fit_centres(anchors: DataFrame, count: int, dimensions: int = DIMENSIONS) -> np.ndarray:
    """Directions that the anchors gather around, from a hash sample of about ``SAMPLE`` of them.

    They decide how early a search can stop, never what it finds.
    """
    drawn = F.pmod(F.xxhash64("id"), F.lit(1 << 40)) < int(min(1.0, SAMPLE / max(count, 1)) * (1 << 40))
    rows = anchors.where(drawn).select("id", "vector").orderBy("id").collect()
    if not rows:
        return np.zeros((1, dimensions))
    points = _unit(np.array([row.vector for row in rows], dtype=float))
    centres = points[:max(1, min(CENTRES, len(points) // MEMBERS))]
    for _ in range(5):
        member = np.argmax(points @ centres.T, axis=1)
        centres = _unit(np.array([points[member == i].sum(axis=0) if (member == i).any() else centre
                                  for i, centre in enumerate(centres)]))
    return centres


class _Best:
    """The first ``k`` candidates of every anchor and slot: highest score, then least ID."""

    def __init__(self, anchors: int, slots: int, k: int):
        self.scores = np.full((anchors, slots, k), -np.inf)
        self.ids = np.full((anchors, slots, k), NO_ID)

    def offer(self, rows: np.ndarray, slot: int, scores: np.ndarray, ids: np.ndarray) -> None:
        """Scores of the same candidates for several anchors; minus infinity where one is not wanted."""
        hit = (scores >= self.scores[rows, slot, -1:]) & np.isfinite(scores)
        changed = np.flatnonzero(hit.any(axis=1))
        for i in changed.tolist():
            row, new = rows[i], np.flatnonzero(hit[i])
            score = np.concatenate([self.scores[row, slot], scores[i, new]])
            found = np.concatenate([self.ids[row, slot], ids[new]])
            first = np.lexsort((found, -score))[:self.scores.shape[2]]
            self.scores[row, slot], self.ids[row, slot] = score[first], found[first]


def _search(centres: np.ndarray, k: int, same_label: bool, dimensions: int):
    """A function that finds the best candidates of one chunk for the anchors of one block."""
    def search(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        empty = pa.table({name: pa.array([], kind) for name, kind in
                          (("anchor_id", pa.int64()), ("slot", pa.int32()), ("found_id", pa.int64()), ("score", pa.int64()))})
        if not len(anchors) or not len(candidates):
            return empty
        anchor_ids, anchor_labels = (anchors[c].to_numpy() for c in ("id", "label"))
        ids, labels = (candidates[c].to_numpy() for c in ("id", "label"))
        # Whole numbers below 2**53 stay exact in doubles, which multiply far faster.
        own, other = (matrix(t["vector"], dimensions).astype(float) for t in (anchors, candidates))
        lows, highs = (np.array(anchors[c].to_pylist(), dtype=float).reshape(len(anchors), -1) for c in ("lows", "highs"))
        best = _Best(len(anchors), lows.shape[1], k)
        own_length, length = np.linalg.norm(own, axis=1), np.linalg.norm(other, axis=1)
        own_cosine = np.clip(_unit(own) @ centres.T, -1, 1)
        angles = np.arccos(np.clip(_unit(other) @ centres.T, -1, 1))
        cluster = np.argmax(own_cosine, axis=1)
        for centre in np.unique(cluster):
            walking = np.flatnonzero(cluster == centre)
            widest = np.arccos(own_cosine[walking, centre].min())
            bound = length * (np.cos(np.maximum(angles[:, centre] - widest, 0)) + ROUNDING)
            order = np.argsort(-bound, kind="stable")
            for start in range(0, len(order), STRIDE):
                # A slot needs what reaches both its lower limit and its k-th best so far.
                needed = np.maximum(lows[walking], best.scores[walking, :, -1]).min(axis=1)
                walking = walking[own_length[walking] * max(bound[order[start]], 0) + ROUNDING >= needed]
                if not len(walking):
                    break
                part = order[start:start + STRIDE]
                scores = own[walking] @ other[part].T
                wanted = (anchor_labels[walking, None] == labels[part]) == same_label
                wanted &= anchor_ids[walking, None] != ids[part]
                for slot in range(lows.shape[1]):
                    within = wanted & (scores >= lows[walking, slot, None]) & (scores <= highs[walking, slot, None])
                    best.offer(walking, slot, np.where(within, scores, -np.inf), ids[part])
        row, slot, place = np.nonzero(best.ids != NO_ID)
        return pa.table({"anchor_id": anchor_ids[row], "slot": slot.astype(np.int32),
                         "found_id": best.ids[row, slot, place], "score": best.scores[row, slot, place].astype(np.int64)})

    return search


def find_best(anchors: DataFrame, rows: DataFrame, centres: np.ndarray, k: int, same_label: bool,
              counts: tuple[int, int], dimensions: int = DIMENSIONS) -> DataFrame:
    """The first ``k`` rows for every anchor and each of its score windows, with ``rank`` from 1.

    An anchor's windows are the arrays ``lows`` and ``highs``; ``slot`` numbers them. ``counts``
    are the numbers of anchors and rows.
    """
    blocks, chunks = -(-counts[0] // BLOCK_ROWS), max(CHUNKS, -(-counts[1] // CHUNK_ROWS))
    dealt = (anchors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(max(blocks, 1))).cast("int"))
             .withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1)))))
    chunked = (rows.withColumn("chunk", F.pmod(F.xxhash64("id", F.lit("chunk")), F.lit(chunks)).cast("int"))
               .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(max(blocks, 1) - 1)))))
    # Both sides may stem from one table; new columns keep them apart.
    dealt = dealt.select(*[F.col(c).alias(c) for c in dealt.columns])
    found = (dealt.groupBy("block", "chunk").cogroup(chunked.groupBy("block", "chunk"))
             .applyInArrow(_search(centres, k, same_label, dimensions), FOUND))
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_negatives(vectors: DataFrame, is_anchor: Column, id_column: str = "vec_id", label: str = "label",
                   column: str = "embedding", positives: int = 5, negatives: int = 5, band: tuple[int, int] = (80, 100),
                   scale: int = SCALE, dimensions: int = DIMENSIONS) -> DataFrame:
    """Hard negatives of every anchor and positive.

    Scores are inner products of whole-number vectors. An anchor's positives are the
    ``positives`` best other rows of its label. For each, the result lists the first
    ``negatives`` rows of other labels whose score lies between the percentages ``band`` of the
    positive's score: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``,
    ``negative_score``. Equal scores are ordered by ID.

    Rows without ID or label and those that ``whole_vector`` leaves out take no part. Of several
    rows with one ID the least label and vector count. An empty table gives an empty result.
    """
    usable = vectors.select(
        F.col(id_column).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
        whole_vector(F.col(column), scale, dimensions).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    rows = usable.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull())
    rows = materialize(rows.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("r"))
                       .select("id", "r.*"), "whole-vectors")
    anchors, candidates = rows.where("anchor").drop("anchor"), rows.drop("anchor")
    counts = anchors.count(), rows.count()
    centres = fit_centres(anchors, counts[0], dimensions)
    everything = [F.array(F.lit(limit)).alias(name) for name, limit in (("lows", float("-inf")), ("highs", float("inf")))]
    near = materialize(find_best(anchors.select("*", *everything), candidates, centres, positives, True, counts, dimensions),
                       "positives")
    windows = near.groupBy("anchor_id").agg(F.map_from_entries(F.collect_list(F.struct("rank", F.struct(
        _percent("score", band[0], up=True).alias("low"), _percent("score", band[1]).alias("high"))))).alias("windows"))

    def limits(end: str, none: float) -> Column:
        """One limit of every window. An anchor with fewer positives gets windows that nothing fits."""
        return F.transform(F.sequence(F.lit(1), F.lit(positives)), lambda rank: F.coalesce(
            F.try_element_at("windows", rank)[end].cast("double"), F.lit(none)))

    asked = anchors.join(windows, F.col("id") == F.col("anchor_id")).select(
        "id", "label", "vector", limits("low", float("inf")).alias("lows"), limits("high", float("-inf")).alias("highs"))
    far = find_best(asked, candidates, centres, negatives, False, counts, dimensions).select(
        "anchor_id", (F.col("slot") + 1).alias("slot"), "rank", F.col("found_id").alias("negative_id"),
        F.col("score").alias("negative_score"))
    return near.select("anchor_id", F.col("rank").alias("slot"), F.col("found_id").alias("positive_id"),
                       F.col("score").alias("positive_score")).join(far, ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _percent(score: str, share: int, up: bool = False) -> Column:
    """``share`` per cent of a whole number, rounded down or up, without leaving whole numbers."""
    hundredths = F.col(score) * share
    even = hundredths + F.pmod(-hundredths, F.lit(100)) if up else hundredths - F.pmod(hundredths, F.lit(100))
    return F.call_function("div", even, F.lit(100))
