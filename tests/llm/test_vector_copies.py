"""Links between vectors against all cosines."""

from __future__ import annotations

import numpy as np

from vaultline.llm.vector_copies import link_vectors, passes_needed


def test_links_equal_brute_force(spark):
    rng = np.random.default_rng(8)
    centres = rng.standard_normal((120, 24))
    x = [*rng.standard_normal((400, 24)), *(c + 0.12 * rng.standard_normal(24) for c in centres for _ in range(4))]
    x += [centres[0] + 0.01 * rng.standard_normal(24) for _ in range(400)]  # more than one block
    x += [x[0]] * 5
    rows = [(i, [float(v) for v in r]) for i, r in enumerate(x)]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [1.0, 2.0], [1e300] * 24]
    rows += [(len(x) + i, v) for i, v in enumerate(odd)]
    got = {r.vec_id: r for r in link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = np.array(x) / np.linalg.norm(x, axis=1)[:, None]
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    lead = np.arange(len(x))
    for _ in range(20):
        lead = np.minimum(lead, np.where(linked, lead, len(x)).min(axis=1))
    assert len(got) == len(rows)
    right = [got[i].n_links == linked[i].sum() and got[i].component_id == lead[i] for i in range(len(x))]
    assert np.mean(right) >= 0.98
    assert all(got[len(x) + i].n_links == 0 and got[len(x) + i].kept for i in range(len(odd)))


def test_pairs_in_a_dense_topic_are_found(spark):
    rng = np.random.default_rng(9)
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    # All have a cosine of about 0.8 with each other, and each of the last 1,000 one of 0.905 with one of the first.
    x = unit(2 * unit(rng.standard_normal(128)) + unit(rng.standard_normal((6000, 128))))
    aside = rng.standard_normal((1000, 128))
    aside = unit(aside - (aside * x[:1000]).sum(axis=1, keepdims=True) * x[:1000])
    x = np.r_[x, 0.905 * x[:1000] + np.sqrt(1 - 0.905**2) * aside]
    table = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(x)], "vec_id long, embedding array<double>")
    got = {r.vec_id: r.component_id for r in link_vectors(table).collect()}
    assert np.mean([got[i] == got[6000 + i] for i in range(1000)]) >= 0.995


def test_small_tables_with_many_partitions(spark):
    rng = np.random.default_rng(10)
    x = rng.standard_normal((50, 64))
    aside = rng.standard_normal((50, 64))
    aside -= (aside * x).sum(axis=1, keepdims=True) / (x * x).sum(axis=1, keepdims=True) * x
    aside *= np.linalg.norm(x, axis=1, keepdims=True) / np.linalg.norm(aside, axis=1, keepdims=True)
    x = np.r_[x, 0.905 * x + np.sqrt(1 - 0.905**2) * aside]
    table = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(x)], "vec_id long, embedding array<double>")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        got = {r.vec_id: r.component_id for r in link_vectors(table).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sum(got[i] == got[50 + i] for i in range(50)) == 50


def test_no_vectors(spark):
    assert link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_more_vectors_take_more_passes():
    assert passes_needed(0, 0.9) <= passes_needed(10_000, 0.9) < passes_needed(10_000_000, 0.9)
