"""Scoring arriving expression profiles with a fitted linear model.

Profiles are read as a stream, z-scored with the model's scaler, joined to the
static covariate table (a stream-static join) and scored with a JVM dot product.
Every scored load is appended to a score table; the current score of a sample is
the one of its latest load, so a reload that arrives later replaces the earlier
score. The stream runs with `availableNow` and a checkpoint, so a restart resumes
without scoring a file twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.operators.models import LinearModel, sigmoid
from cohortlab.plans.model_jobs import model_features, with_raw_covariates
from cohortlab.session import scratch_path
from cohortlab.sources.tables import read_stream
from cohortlab.sources.profiles import micros_since_epoch


def score_profile_stream(ctx, des, model: LinearModel, files_per_batch: int = 1) -> DataFrame:
    """(sample_id, test_set, status, decision_function, probability) for the design's labelled rows."""
    spark = ctx.spark
    out = scratch_path(spark, "profile_scores")
    stream = (read_stream(spark, ctx.data_dir, "expression_profiles", files_per_batch)
              .where(F.size(F.filter("values", lambda x: x.isNull())) == 0)
              .select("sample_id", micros_since_epoch("loaded_at").alias("k"), "values"))
    if des.covariates:
        stream = with_raw_covariates(stream, ctx.t.sample_covariates, des.covariates)
    stream = stream.withColumn("x", model_features(des.scaler))
    scored = stream.select("sample_id", "k", model.decision("x").alias("decision_function"))
    query = (scored.writeStream.format("parquet")
             .option("path", out + "/scores").option("checkpointLocation", out + "/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    current = (spark.read.parquet(out + "/scores").groupBy("sample_id")
               .agg(F.max_by("decision_function", "k").alias("decision_function")))
    labelled = des.rows.select("sample_id", "status", (F.col("partition") == "test").cast("int").alias("test_set"))
    return (labelled.join(current, "sample_id")
            .select("sample_id", "test_set", "status", "decision_function",
                    sigmoid(F.col("decision_function")).alias("probability")))
