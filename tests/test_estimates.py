"""Sketch-based answers stay within their stated error; k-means equals a brute-force run."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tallgrass import queries
from tallgrass.operators.kmeans import kmeans


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_distinct_estimates_within_five_percent(spark, data_dir, folder_name):
    folder = f"{data_dir}/{folder_name}"
    est = {r.move_id: r.n_learners_est for r in queries.approx_learners_per_move(spark, folder).collect()}
    exact = {r.move_id: r.n_learners for r in queries.learners_per_move(spark, folder).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n
    est = {r.creature_generation: r.n_creatures_est for r in queries.approx_count_by_generation(spark, folder).collect()}
    exact = {r.creature_generation: r.n_creatures for r in queries.count_by_generation(spark, folder).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_quantiles_within_rank_error(spark, data_dir, folder_name):
    folder = f"{data_dir}/{folder_name}"
    values = queries.current_base_stats(spark, folder).toPandas()
    for r in queries.approx_stat_quantiles(spark, folder).collect():
        v = values.loc[values.base_stat_name == r.base_stat_name, "base_stat"].to_numpy()
        n = len(v)
        assert r.value in set(v)
        assert (v <= r.value).sum() >= (r.q - 0.01) * n
        assert (v >= r.value).sum() >= (1 - r.q - 0.01) * n


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_heavy_moves(spark, data_dir, folder_name):
    folder = f"{data_dir}/{folder_name}"
    rows = queries.learners_per_move(spark, folder).toPandas()
    share = rows.set_index("move_id").n_rows / rows.n_rows.sum()
    got = {r.move_id: r.est_share for r in queries.approx_heavy_moves(spark, folder).collect()}
    assert set(share[share >= 0.05].index) <= set(got)
    for k, s in got.items():
        assert share[k] >= 0.04 and abs(s - share[k]) <= 0.01


def test_kmeans_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    # Made-up points: three blobs plus exact duplicates and a lone far point.
    pts = np.vstack([rng.normal(c, 3, size=(60, 2)) for c in ((0, 0), (40, 0), (0, 40))] +
                    [np.array([[5.0, 5.0]] * 4), np.array([[200.0, 200.0]])]).round(1)
    pdf = pd.DataFrame({"id": np.arange(len(pts), dtype=np.int64), "a": pts[:, 0], "b": pts[:, 1]})
    df = spark.createDataFrame(pdf.sample(frac=1, random_state=1))
    init = pts[:4].tolist()
    result, centres, _ = kmeans(df, "id", ["a", "b"], init)
    got = result.toPandas().sort_values("id")
    c = np.array(init)
    prev = None
    for _ in range(100):
        lab = ((pts[:, None, :] - c[None]) ** 2).sum(2).argmin(1)
        new = np.array([pts[lab == i].mean(0) if (lab == i).any() else c[i] for i in range(len(c))])
        if prev is not None and (lab == prev).all():
            break
        prev, c = lab, new
    assert (got.cluster.to_numpy() == lab).all()
    assert np.allclose(got.distance.to_numpy(), np.sqrt(((pts - new[lab]) ** 2).sum(1)))


def test_stat_clusters_cover_complete_points(spark, sf01):
    res = queries.stat_clusters(spark, sf01).toPandas()
    wide = queries.stats_wide(spark, sf01).toPandas().dropna(subset=["vigor", "might", "guard", "focus",
                                                                     "resolve", "haste"])
    assert sorted(res.id) == sorted(wide.id)
    assert set(res.cluster) <= set(range(8)) and (res.distance >= 0).all()
