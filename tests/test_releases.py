import math
from datetime import datetime

import pytest

from cohortlab.plans import release_jobs as RJ
from cohortlab.sources import releases as R

# Made up for the test: text that could be taken for a part of the file's own format.
TEXTS = [None, "", " ", "a\tb", "two\nlines", "\r\n", '"quoted"', "%N", "%09", "100% #1", "#sample_id", "\\N", "Ünïcode ", "NULL"]
SCHEMA = "sample_id string, note string, burden double, n long, ok boolean, at timestamp"


def table(spark):
    numbers = [0.1 + 0.2, 1e-310, -0.0, math.inf, math.nan, None, 1 / 3, 1e22, 5.0, 2 ** 53 + 0.0, 3.3, 4.4, 5.5, 6.6]
    rows = [(f"s{k}", text, x, k if k % 3 else None, k % 2 == 0, datetime(2015, 1, 1, 0, 0, k, 123456))
            for k, (text, x) in enumerate(zip(TEXTS, numbers))]
    return spark.createDataFrame(rows, SCHEMA)


def test_tables_come_back_whatever_the_order_of_columns(spark, tmp_path):
    source = table(spark)
    R.write_table_text(source.select(*reversed(source.columns)), str(tmp_path / "t"))
    found = R.read_table_text(spark, str(tmp_path / "t"), source.schema)
    assert found.dtypes == source.dtypes
    assert sorted(map(repr, found.collect())) == sorted(map(repr, source.collect()))
    with pytest.raises(ValueError):
        R.read_table_text(spark, str(tmp_path / "t"), source.withColumnRenamed("n", "m").schema)


def test_matrix_keeps_positives_and_what_was_assayed(spark, tmp_path):
    rows = [("s1", [30, 7]), ("#s\t2", []), ("s3", [9, 30, 999])]
    R.write_target_matrix(spark.createDataFrame(rows, "sample_id string, targets array<long>"), [30, 9, 7, 12], str(tmp_path / "m"))
    found, targets = R.read_target_matrix(spark, str(tmp_path / "m"))
    assert {r["sample_id"]: r["targets"] for r in found.collect()} == {"s1": [7, 30], "#s\t2": [], "s3": [9, 30]}
    assert targets == [7, 9, 12, 30]


def test_broken_files_are_errors(spark, tmp_path):
    spark.createDataFrame([("#sample_id\t5",), ("a\t2",)], "value string").write.text(str(tmp_path / "cell"))
    spark.createDataFrame([("#sample_id\t5",), ("a",)], "value string").write.text(str(tmp_path / "short"))
    for name in ("cell", "short"):
        with pytest.raises(Exception, match="neither 0 nor 1|columns are named"):
            R.read_target_matrix(spark, str(tmp_path / name))[0].collect()


def test_a_release_is_parsed_once_and_again_when_a_file_changes(spark, tmp_path, monkeypatch):
    paths = [str(tmp_path / name) for name in ("matrix", "covariates", "samples")]
    R.write_target_matrix(spark.createDataFrame([("a", [2]), ("b", [])], "sample_id string, targets array<long>"), [2, 3], paths[0])
    covariates = spark.createDataFrame([("a", 1.5)], "sample_id string, n_mutations_log1p double")
    samples = spark.createDataFrame([("b", "x\ty", ""), ("a", None, "o")], "sample_id string, disease string, organ string")
    R.write_table_text(covariates, paths[1])
    R.write_table_text(samples, paths[2])
    load = lambda: RJ.assayed_samples(RJ.load_release(spark, *paths, covariates.schema, samples.schema, str(tmp_path / "kept")))
    expected = {("a", 2, (2,), None, "o", 1.5), ("b", 2, (), "x\ty", "", None)}
    rows = lambda df: {tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in df.collect()}
    assert rows(load()) == expected

    parsed = []
    read = R._read_lines
    monkeypatch.setattr(R, "_read_lines", lambda spark, path: parsed.append(path) or read(spark, path))
    assert rows(load()) == expected and not parsed
    spark.createDataFrame([("#sample_id\tn_mutations_log1p",), ("a\t2.5",)], "value string").write.mode("append").text(paths[1])
    load()
    assert set(parsed) == {paths[1]}
