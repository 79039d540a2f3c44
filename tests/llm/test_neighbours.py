"""Nearest-vector search against brute force, with odd vectors."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from mailwatch.llm.neighbours import _lifted, _listed, fit_centroids, nearest_vectors

SCHEMA = "vec_id bigint, embedding array<float>, list int, key string"


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(4)
    points = {i: rng.normal(size=8).astype(np.float32) for i in range(600)}
    points |= {i: points[0] for i in range(600, 700)}
    odd = [(701, None), (702, [0.0] * 8), (703, [float("nan")] + [1.0] * 7), (704, [None] + [1.0] * 7), (705, [1.0])]
    rows = [(i, p.tolist(), 1, "k") for i, p in points.items()] + [(i, v, 1, "k") for i, v in odd]
    got = {}
    for r in nearest_vectors(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0, 20).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert set(got) == {i for i in points if i % 20 == 0}
    hits = 0
    for i, found in got.items():
        score = {j: float(p.astype(float) @ points[i].astype(float)) for j, p in points.items() if j != i}
        want = sorted(score, key=lambda j: (-round(score[j], 9), j))[:20]
        found.sort()
        assert [rank for rank, _, _ in found] == list(range(1, 21))
        assert all(abs(score[j] - s) < 1e-9 for _, j, s in found)
        hits += len(set(want) & {j for _, j, _ in found})
    assert hits >= 0.9 * 20 * len(got)


def test_queries_read_enough_of_many_lists():
    points = np.random.default_rng(6).normal(size=(20_000, 64))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    graph = fit_centroids(_lifted(points, 1.0), 2048)

    def lists(rows, queries):
        batch = pa.RecordBatch.from_pydict({"embedding": pa.array(list(points[rows])), "row": rows})
        out = np.zeros((len(points), len(graph.centroids)), bool)
        for part in _listed(graph, 1.0, queries)(iter([batch])):
            out[part.column("row").to_numpy(), part.column("list").to_numpy()] = True
        return out

    asked = np.arange(50)
    near = np.argsort(-(points[asked] @ points.T), axis=1)[:, 1:21]
    read, kept = lists(asked, True), lists(np.unique(near), False)
    assert len(graph.centroids) == 2048
    assert np.mean([(kept[near[i]] & read[i]).any(axis=1).mean() for i in asked]) >= 0.9


def test_few_or_no_vectors(spark):
    two = spark.createDataFrame([(0, [1.0, 2.0], 1, ""), (1, [3.0, 1.0], 1, "")], SCHEMA)
    assert [tuple(r) for r in nearest_vectors(two, F.lit(True)).orderBy("query_id").collect()] == [(0, 1, 1, 5.0), (1, 1, 0, 5.0)]
    assert nearest_vectors(two.limit(0), F.lit(True)).count() == 0
