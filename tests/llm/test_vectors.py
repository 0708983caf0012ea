import numpy as np
import pytest

from clickwise.llm import vectors


def brute_force(rows, least):
    good = {i: np.array(v, float) for i, v in rows
            if v is not None and None not in v and np.isfinite(v).all() and np.any(v)}
    near = {i: [j for j in good if j != i and len(good[i]) == len(good[j])
                and good[i] @ good[j] / (np.linalg.norm(good[i]) * np.linalg.norm(good[j])) >= least]
            if i in good else [] for i, _ in rows}
    low = {i: i for i, _ in rows}
    for _ in rows:
        low = {i: min([low[i], *(low[j] for j in near[i])]) for i in low}
    return {i: (len(near[i]), low[i]) for i, _ in rows}


@pytest.mark.parametrize("bucket_rows, block_rows", [(4096, 4096), (4096, 40), (10, 4096), (10, 8)])
def test_matches_brute_force(spark, monkeypatch, bucket_rows, block_rows):
    monkeypatch.setattr(vectors, "BUCKET_ROWS", bucket_rows)
    monkeypatch.setattr(vectors, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(block_rows)
    rows = []
    for centre in rng.standard_normal((12, 24)):
        for spread in (0, 0, 0, 0.2, 0.3, 0.45, 0.5, 0.6):
            rows.append((centre + spread * rng.standard_normal(24)).astype(np.float32).tolist())
    rows += [None, [], [0.0] * 24, [None] + [1.0] * 23, [float("nan")] * 24, [float("inf")] * 24, [1.0, 0.0], [2.0, 0.0]]
    ids = rng.permutation(len(rows)).tolist()
    table = list(zip(ids, rows))
    got = vectors.link_vectors(spark.createDataFrame(table, "vec_id bigint, embedding array<float>"), miss=1e-6)
    assert {r.id: (r.links, r.component) for r in got.collect()} == brute_force(table, 0.9)


def test_empty_table(spark):
    assert vectors.link_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).count() == 0


def test_few_links_are_missed_at_the_threshold(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BUCKET_ROWS", 50)
    rng = np.random.default_rng(5)
    base, other = (v / np.linalg.norm(v, axis=1)[:, None] for v in rng.standard_normal((2, 1000, 64)))
    other -= (base * other).sum(axis=1)[:, None] * base
    other /= np.linalg.norm(other, axis=1)[:, None]
    near = 0.901 * base + np.sqrt(1 - 0.901 ** 2) * other
    table = list(enumerate(np.concatenate([base, near]).tolist()))
    got = vectors.link_vectors(spark.createDataFrame(table, "vec_id bigint, embedding array<double>")).collect()
    assert all(r.links <= 1 and r.component in (r.id, r.id - 1000) for r in got)
    assert sum(r.links for r in got) >= 2 * 970
