import os
from collections import Counter
from datetime import datetime

from cohortlab.plans import classifier as C
from tests.conftest import data_dir

PASSES = 8


def folder_with_requests(spark, path, requests):
    """The small tables with other requests, made up for the test."""
    source = data_dir("sf0.01")
    for name in os.listdir(source):
        if name != "classifier_requests.parquet":
            os.symlink(os.path.join(source, name), path / name)
    rows = [(k, genes, cohorts, 7, datetime(2020, 1, 1)) for k, genes, cohorts in requests]
    spark.createDataFrame(rows, "request_id long, gene_ids string, disease_acronyms string, split_seed int, "
                                "submitted_at timestamp").write.parquet(str(path / "classifier_requests.parquet"))
    return str(path)


def test_report_has_each_model_of_each_valid_request(spark, tmp_path):
    hits = spark.read.parquet(data_dir("sf0.01") + "/mutation_calls.parquet").select("gene_id").distinct()
    genes = spark.read.parquet(data_dir("sf0.01") + "/genes.parquet")
    silent = genes.join(hits, "gene_id", "left_anti").agg({"gene_id": "min"}).first()[0]
    folder = folder_with_requests(spark, tmp_path, [
        (1, "895469-490000", "LSX-THX-BRX"), (2, "490000 - 895469", "BRX-THX-LSX"), (3, "895469", None),
        (4, str(silent), "LSX-THX"), (5, "not a gene", "LSX")])
    report = {(r["request_id"], r["feature_set"]): r.asDict() for r in C.classifier_report(spark, folder, PASSES).collect()}
    assert set(report) == {(k, s) for k in (1, 2, 3, 4) for s in C.FEATURE_SETS}
    samples = Counter({1: 0, 3: 0})
    for r in C.usable_samples(C.Context(spark, folder)).collect():
        samples[3] += 1
        samples[1] += r["cohort"] in ("LSX", "THX", "BRX")
    size = lambda k, s: sum(report[k, s][c] for c in ("n_negative", "n_zero", "n_positive"))
    for k, cohorts in ((1, 3), (3, 20)):
        assert size(k, "covariates") == cohorts + 1
        assert size(k, "full") == size(k, "expressions") + size(k, "covariates")
        assert size(k, "expressions") == min(30, samples[k] - 1)
        for s in C.FEATURE_SETS:
            assert report[k, s]["alpha"] in C.ALPHAS and report[k, s]["train_auroc"] is not None
            assert report[k, s]["zero_share"] == report[k, s]["n_zero"] / size(k, s)
    for s in C.FEATURE_SETS:
        values = [{c: v for c, v in report[k, s].items() if c != "request_id"} for k in (1, 2, 4)]
        assert values[0] == values[1]
        assert all(v is None for c, v in values[2].items() if c != "feature_set")
