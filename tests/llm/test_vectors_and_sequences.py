"""Centroid clusters, hard negatives and packed sequences against plain Python on small made-up rows."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from headway.llm import centroids, jobs, negatives, sequences, vectors

DIM = 4
VECTORS = "vec_id long, label int, embedding array<float>, row string, cluster int"


def vector_rows(count: int, seed: int = 5, spread: int = 6):
    """Coarse random vectors, so that ties are common, with repeated rows and vectors that can't take part."""
    rng = np.random.default_rng(seed)
    points = rng.integers(-spread, spread, (count, DIM)) / 4
    rows = [(i, int(rng.integers(3)), p.tolist(), "r", -1) for i, p in enumerate(points)]
    odd = [None, [], [1.0] * (DIM - 1), [1.0] * (DIM + 1), [None] + [1.0] * (DIM - 1),
           [float("nan")] + [1.0] * (DIM - 1), [float("inf")] + [1.0] * (DIM - 1), [3e38] + [1.0] * (DIM - 1)]
    return rows, [(count + i, 1, v, None, None) for i, v in enumerate(odd)]


def test_search_finds_the_nearest_centroid_and_the_smaller_number_of_equal_ones():
    rng = np.random.default_rng(1)
    for count in (1, 2, 7, 40):
        points, centres = rng.integers(-3, 4, (300, DIM)), rng.integers(-3, 4, (count, DIM))
        apart = ((points[:, None] - centres[None]) ** 2).sum(axis=2)
        at, best = centroids.NeighbourLists(centres).nearest(points)
        assert at.tolist() == apart.argmin(axis=1).tolist()
        assert best.tolist() == apart.min(axis=1).tolist()


def test_clusters_equal_plain_rounds_of_means(spark):
    good, odd = vector_rows(200)
    whole = centroids.whole_vectors(spark.createDataFrame(good + odd + good[:20], VECTORS), scale=8, dimensions=DIM)
    start = centroids.first_centroids(whole, 5, F.col("row.vec_id"))
    fitted = centroids.fit_centroids(whole, start, rounds=4)
    found = centroids.assign_clusters(whole, fitted).select("row.vec_id", "row.row", "cluster", "distance").collect()

    points = np.floor(8 * np.array([r[2] for r in good + good[:20]])).astype(int)
    ids = [r[0] for r in good + good[:20]]
    order = sorted(range(len(ids)), key=lambda i: (ids[i], points[i].tolist()))
    centres = points[order[:5]]
    for _ in range(4):
        nearest = ((points[:, None] - centres[None]) ** 2).sum(axis=2).argmin(axis=1)
        centres = np.array([points[nearest == i].sum(axis=0) // (nearest == i).sum() if (nearest == i).any() else c
                            for i, c in enumerate(centres)])
    apart = ((points[:, None] - centres[None]) ** 2).sum(axis=2)
    assert fitted.tolist() == centres.tolist()
    assert sorted(map(tuple, found)) == sorted(
        (ids[i], "r", int(apart[i].argmin()), int(apart[i].min())) for i in range(len(ids)))


def test_clusters_of_no_vectors(spark):
    _, odd = vector_rows(0)
    for rows in ([], odd):
        whole = centroids.whole_vectors(spark.createDataFrame(rows, VECTORS), dimensions=DIM)
        fitted = centroids.fit_centroids(whole, centroids.first_centroids(whole, 8, F.col("row.vec_id")))
        assert centroids.assign_clusters(whole, fitted).collect() == []


def plain_negatives(rows, scale: int):
    points = {i: (label, np.floor(scale * np.array(v)).astype(int)) for i, label, v, *_ in rows}
    out = []
    for anchor in (i for i in points if i % 10 == 0):
        label, own = points[anchor]
        ranked = sorted((-int(own @ v), i, other == label) for i, (other, v) in points.items() if i != anchor)
        for score, positive, same in [r for r in ranked if r[2]][:5]:
            fitting = [(-s, i) for s, i, other in ranked if not other and 80 * -score <= 100 * -s <= 100 * -score]
            out += [(anchor, positive, rank + 1, i, -score, s) for rank, (s, i) in enumerate(fitting[:5])]
    return sorted(out)


@pytest.mark.parametrize("stride", [8, 512])
def test_negatives_equal_a_full_search(spark, monkeypatch, stride):
    monkeypatch.setattr(negatives, "CHUNKS", 3)
    monkeypatch.setattr(negatives, "BLOCK_ROWS", 10)
    good, odd = vector_rows(230)
    no_id, no_label = (None, 1, [1.0] * DIM, "r", 0), (999, None, [1.0] * DIM, "r", 0)
    table = spark.createDataFrame(good + odd + good[::7] + [no_id, no_label], VECTORS)
    monkeypatch.setattr(negatives, "STRIDE", stride)
    found = negatives.mine_negatives(table, F.col("vec_id") % 10 == 0, scale=8, dimensions=DIM)
    expected = plain_negatives(good, 8)
    assert len(expected) > 100
    assert sorted(map(tuple, found.collect())) == expected


def test_list_search_stops_early_and_misses_nothing():
    """Vectors in two opposite bundles: a member needs only its own side of the list."""
    rng = np.random.default_rng(2)
    side = np.where(np.arange(4000) % 2, 1, -1)[:, None] * np.array([[40, 0, 0, 0]])
    points = side + rng.integers(-3, 4, (4000, DIM))
    import pyarrow as pa
    table = pa.table({"id": np.arange(4000), "label": np.zeros(4000, int), "vector": pa.array(points.tolist())})
    some = table.slice(0, 50).append_column("lows", pa.array([[-np.inf]] * 50)).append_column("highs", pa.array([[np.inf]] * 50))
    seen = []
    offer = negatives._Best.offer

    class Counting(negatives._Best):
        def offer(self, rows, slot, scores, ids):
            seen.append(scores.size)
            offer(self, rows, slot, scores, ids)

    original, negatives._Best = negatives._Best, Counting
    try:
        centres = np.array([[1.0, 0, 0, 0], [-1.0, 0, 0, 0]])
        found = negatives._search(centres, 5, True, DIM)(some, table).to_pandas()
    finally:
        negatives._Best = original
    assert sum(seen) < 50 * 4000 * 0.6
    for anchor, rows in found.groupby("anchor_id"):
        scores = points @ points[anchor]
        best = sorted((-int(s), i) for i, s in enumerate(scores) if i != anchor)[:5]
        assert sorted(zip(-rows["score"], rows["found_id"])) == best


def test_negatives_of_empty_tables_and_lone_labels(spark):
    lone = [(10 * i, i, [1.0] * DIM, "r", 0) for i in range(5)]
    for rows in ([], lone, [(1, 1, [1.0] * DIM, "r", 0)]):
        table = spark.createDataFrame(rows, VECTORS)
        assert negatives.mine_negatives(table, F.col("vec_id") % 10 == 0, dimensions=DIM).collect() == []


def test_the_fullest_sequence_closes_first():
    open_sequences = sequences.OpenSequences(10, limit=2)
    assert [open_sequences.put(size) for size in (6, 7, 3, 4, 9, 8)] == [(0, 0), (1, 0), (1, 7), (0, 6), (2, 0), (3, 0)]
    assert open_sequences.put(5) == (4, 0)  # closes the one with room 1
    assert open_sequences.put(1) == (3, 8)
    assert sorted(open_sequences.still_open()) == [3, 4]


def check_packing(rows, length: int) -> int:
    """Pieces follow each other without gaps; returns the number of sequences."""
    filled = defaultdict(list)
    for size, sequence, offset in rows:
        filled[sequence].append((offset, size))
    for places in filled.values():
        end = 0
        for offset, size in sorted(places):
            assert offset == end
            end += size
        assert end <= length
    return len(filled)


@pytest.mark.parametrize("tasks", [1, 9])
def test_sequences_are_few_and_hold_every_piece_once(spark, monkeypatch, tasks):
    monkeypatch.setattr(sequences, "TASK_ROWS", 3000 // tasks)
    sizes = np.random.default_rng(3).integers(1, 101, 3000).tolist()
    pieces = spark.createDataFrame([(i, s, "x", 1) for i, s in enumerate(sizes)],
                                   "n int, length int, row string, offset int").repartition(tasks)
    packed = sequences.pack(pieces, length=100, open_sequences=64).select("row.n", "row.length", "sequence_id", "offset").collect()
    assert sorted((r.n, r.length) for r in packed) == list(enumerate(sizes))
    count = check_packing([r[1:] for r in packed], 100)
    assert count <= 1.03 * sum(sizes) / 100 + 2
    assert sequences.pack(pieces.limit(0)).collect() == []


def test_cut_documents_hold_the_tokenizers_ids(spark):
    from tokenizers import Tokenizer
    table = jobs.tokenizer_file(jobs.WORD_FILE).decode()
    tokenizer = Tokenizer.from_str(table)
    texts = [None, "", " \n ", "It's 1234 words,\tDON'T split\n\nthem. " * 40, "é é ́x ΑΣ İ ß 漢字かな 👩‍👩‍👧 \x1c.",
             "<|endoftext|> a<|endoftext|>b", "x" * 5000, "same", "same"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").withColumn("piece", F.lit("clash"))
    found = defaultdict(list)
    for r in sequences.cut_documents(docs, table, length=50).orderBy("row.doc_id", "piece").collect():
        assert r.row.piece == "clash" and (r.piece, r.start) == (len(found[r.row.doc_id]), 50 * len(found[r.row.doc_id]))
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length <= 50
        found[r.row.doc_id].append(ids)
    for number, text in enumerate(texts):
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert sum(found[number], []) == expected
        assert all(len(piece) == 50 for piece in found[number][:-1])


def test_jobs_over_the_odd_corpus(spark, odd_archive):
    clustered = jobs.cluster_vectors(spark, odd_archive)
    assert clustered.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    rows = clustered.collect()
    assert {r.inertia for r in rows} == {sum(r.distance for r in rows)}
    usable = spark.read.parquet(os.path.join(odd_archive, "embeddings.parquet")).where(
        vectors.whole_vector(F.col("embedding"), 1024, 64).isNotNull()).count()
    assert len(rows) == usable
    packed = jobs.pack_sequences(spark, odd_archive)
    assert packed.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    placed = [(r.length, r.sequence_id, r.offset) for r in packed.collect()]
    assert check_packing(placed, 2048) <= 1.01 * sum(p[0] for p in placed) / 2048 + 1
