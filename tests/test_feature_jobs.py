import numpy as np
import pytest

from cohortlab.operators import decomposition as D
from cohortlab.operators import features as FT
from cohortlab.plans import feature_jobs as J
from cohortlab.plans import feature_sql as Q
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_views

CASES = [
    (J.feature_statistics, Q.FEATURE_STATISTICS_SQL),
    (J.standardize_features, Q.STANDARDIZE_FEATURES_SQL),
    (J.select_top_mad_features, Q.SELECT_TOP_MAD_FEATURES_SQL),
    (J.expression_long, Q.EXPRESSION_LONG_SQL),
    (J.feature_correlations, Q.FEATURE_CORRELATIONS_SQL),
    (J.expression_density, Q.EXPRESSION_DENSITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, job, sql, scale):
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), duck_views(folder), sql, digits=7)


def test_scaling_and_mad_hand_cases(spark):
    df = spark.createDataFrame([("a", [1.0, 5.0, 1.0]), ("b", [2.0, 5.0, 2.0]), ("c", [3.0, 5.0, 4.0]),
                                ("d", [None, 5.0, 9.0])], "sample_id string, values array<double>")
    z = {r["sample_id"]: r["values"] for r in FT.standardize(df).collect()}
    assert z["a"][0] == pytest.approx(-1.224745, abs=1e-6)
    assert z["b"][0] == pytest.approx(0.0, abs=1e-12)
    assert z["c"][0] == pytest.approx(1.224745, abs=1e-6)
    assert z["d"][0] is None
    assert all(z[k][1] == 0.0 for k in z)
    mad = {r["feature_idx"]: r["mad"] for r in FT.feature_mad(df).collect()}
    assert mad[2] * 0.6744897501960817 == pytest.approx(1.5)
    assert mad[2] == pytest.approx(2.223903, abs=1e-6)


def _numpy_spectrum(x):
    z = (x - x.mean(0)) / x.std(0)
    cov = np.cov(z, rowvar=False)
    w, v = np.linalg.eigh(cov)
    return w[::-1], v[:, ::-1]


def test_pca_matches_numpy(spark):
    folder = data_dir("sf0.01")
    spectrum = J.pca_spectrum(spark, folder).orderBy("component").collect()
    data = J.standardized_complete(J.Context(spark, folder)).collect()
    x = np.array([r["values"] for r in data])
    w, v = _numpy_spectrum(x)
    got = np.array([r["explained_variance"] for r in spectrum])
    assert len(got) == min(x.shape[0] - 1, x.shape[1])
    assert np.allclose(got, w[:len(got)], rtol=1e-6, atol=1e-8)
    assert spectrum[-1]["cumulative_ratio"] == 1.0
    loadings = J.pca_loadings(spark, folder).collect()
    comp1 = np.zeros(x.shape[1])
    for r in loadings:
        if r["component"] == 1:
            comp1[r["feature_idx"]] = r["loading"]
    ref = v[:, 0] * np.sign(v[np.argmax(np.abs(v[:, 0])), 0])
    assert np.allclose(comp1, ref, atol=1e-6)
    assert comp1[np.argmax(np.abs(comp1))] > 0


def test_randomized_pca_within_tolerance(spark):
    folder = data_dir("sf0.01")
    exact = [r["explained_variance"] for r in J.pca_spectrum(spark, folder).orderBy("component").collect()][:10]
    approx = [r["explained_variance"] for r in J.approx_pca_scores(spark, folder).orderBy("component").collect()]
    assert len(approx) == 10
    assert max(abs(a - b) for a, b in zip(approx, exact)) <= 0.01 * exact[0]
    assert abs(sum(approx) - sum(exact)) <= 0.01 * sum(exact)


def test_low_rank_randomized_pca_matches_numpy(spark):
    rng = np.random.default_rng(3)
    basis = np.linalg.qr(rng.standard_normal((40, 3)))[0]
    x = rng.standard_normal((300, 3)) * np.array([10.0, 5.0, 2.0]) @ basis.T + 0.01 * rng.standard_normal((300, 40))
    df = spark.createDataFrame([(str(i), [float(v) for v in row]) for i, row in enumerate(x)],
                               "sample_id string, values array<double>")
    res = D.randomized_pca(df, 3, iterations=3)
    w = np.linalg.eigvalsh(np.cov(x, rowvar=False))[::-1][:3]
    assert np.allclose(res.eigenvalues, w, rtol=1e-4)


def test_random_projection_keeps_distances(spark):
    folder = data_dir("sf0.01")
    proj = {r["sample_id"]: np.array(r["projected"]) for r in J.random_projection(spark, folder).collect()}
    ctx = J.Context(spark, folder)
    raw = {r["sample_id"]: np.array(r["values"]) for r in ctx.complete.select("sample_id", "values").collect()}
    keys = sorted(raw)
    assert set(keys) == set(proj)
    ok = total = 0
    for i in range(len(keys)):
        for j in range(i + 1, len(keys)):
            a = np.sum((raw[keys[i]] - raw[keys[j]]) ** 2)
            b = np.sum((proj[keys[i]] - proj[keys[j]]) ** 2)
            total += 1
            ok += 0.7 <= b / a <= 1.3
    assert ok / total >= 0.95


def test_components_for_variance_rule(spark):
    folder = data_dir("sf0.01")
    spectrum = J.pca_spectrum(spark, folder).orderBy("component").collect()
    got = {r["threshold"]: r["n_components"] for r in J.components_for_variance(spark, folder).collect()}
    for t in J.VARIANCE_THRESHOLDS:
        want = next((r["component"] for r in spectrum if r["cumulative_ratio"] > t), None)
        assert got[t] == want
    assert got[1.0] is None


def test_grouped_pca_ratios(spark):
    rows = J.grouped_pca(spark, data_dir("sf0.1")).collect()
    assert rows
    for r in rows:
        assert 0 <= r["ratio"] <= 1 and r["n_samples"] >= 11


def _grouped_rows(seed=3):
    """Made-up rows: a hot group over many partitions, a constant feature, a small group and a null group."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(90):
        rows.append(("hot", [float(v) for v in rng.normal(size=3)] + [5.0, float(rng.normal() * 1e3)]))
    for i in range(14):
        rows.append(("mid", [float(v) for v in rng.normal(size=5) * [1, 2, 3, 4, 5]]))
    for i in range(3):
        rows.append(("tiny", [float(v) for v in rng.normal(size=5)]))
    rows.append((None, [1.0, 2.0, 3.0, 4.0, 5.0]))
    rows.append((None, [1.0, 2.0, 3.0, 4.0, 5.0]))
    return rows


def test_group_moment_sums_match_brute_force(spark):
    rows = _grouped_rows()
    df = spark.createDataFrame(rows, "g string, values array<double>").repartition(7)
    pdf = D.group_moment_sums(df, "g", fanin=2).toPandas()
    got = {g: D.moments_from_blocks(part) for g, part in pdf.groupby("g")}
    assert set(got) == {"hot", "mid", "tiny"}
    for g, (n, s, gram) in got.items():
        x = np.array([v for k, v in rows if k == g])
        assert n == len(x)
        np.testing.assert_allclose(s, x.sum(axis=0), rtol=1e-12)
        np.testing.assert_allclose(gram, x.T @ x, rtol=1e-12)


def test_grouped_pca_matches_numpy(spark):
    rows = _grouped_rows()
    df = spark.createDataFrame(rows, "g string, values array<double>").repartition(5)
    got = {(r["g"], r["component"]): (r["ratio"], r["n_samples"]) for r in D.grouped_pca(df, "g", k=3).collect()}
    assert {g for g, _ in got} == {"hot", "mid"}
    for g in ["hot", "mid"]:
        x = np.array([v for k, v in rows if k == g])
        std = x.std(axis=0)
        z = np.where(std > 0, (x - x.mean(axis=0)) / np.where(std > 0, std, 1.0), 0.0)
        eig = np.sort(np.linalg.eigvalsh(z.T @ z))[::-1]
        for c in range(3):
            ratio, n = got[(g, c + 1)]
            assert n == len(x)
            assert ratio == pytest.approx(eig[c] / eig.sum(), abs=1e-9)


def test_scores_on_many_components_need_no_plan_as_large_as_these(spark, capsys):
    rng = np.random.default_rng(2)
    x, components, mean = rng.normal(size=(20, 400)), rng.normal(size=(400, 300)), rng.normal(size=400)
    rows = spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(x)], "id int, values array<double>")
    scores = D.project(rows, D.PCAResult(np.ones(300), 300.0, components, mean, 20), 300).select("id", "scores")
    assert np.allclose([r["scores"] for r in scores.orderBy("id").collect()], (x - mean) @ components)
    scores.explain(True)
    assert len(capsys.readouterr().out) < 10_000


def test_moments_of_few_rows_are_no_larger_than_the_rows(spark):
    x = np.random.default_rng(5).normal(size=(40, 30))
    df = spark.createDataFrame([(i % 2, v.tolist()) for i, v in enumerate(x)], "g int, values array<double>").repartition(8)
    passed_on = D._moment_partials(df, "g", "values").toPandas()
    assert sum(map(len, passed_on["ss"])) <= x.size
    for fanin in (3, 32):
        for g, part in D.group_moment_sums(df, "g", fanin=fanin).toPandas().groupby("g"):
            n, total, squares = D.moments_from_blocks(part)
            own = x[g::2]
            assert n == 20 and np.allclose(total, own.sum(axis=0)) and np.allclose(squares, own.T @ own)
