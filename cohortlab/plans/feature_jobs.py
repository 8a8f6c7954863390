"""Feature statistics, transforms and decompositions of the current expression profiles.

Each job is a function of (spark, data_dir). Decomposition jobs use the profiles
without missing elements, z-scored over those same profiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.functions.columns import normalize_cohort, normalize_gender, trimmed
from cohortlab.operators import decomposition as D
from cohortlab.operators import features as FT
from cohortlab.operators.confounders import explained_by_attributes
from cohortlab.operators.joins import broadcast_checked
from cohortlab.operators.summaries import balanced_cohorts
from cohortlab.operators.targets import positive_pairs
from cohortlab.plans.context import Context

PCA_COMPONENTS = 10
CONTROL_COHORT = "BRX"  # judged whether its genders are balanced or not
VARIANCE_THRESHOLDS = [0.25, 0.4, 0.5, 0.6, 0.7, 0.75, 0.8, 0.9, 0.95, 0.98, 0.99, 1.0]
PROJECTION_SIZE = 256


def standardized_complete(ctx: Context) -> DataFrame:
    """Complete current profiles of known samples, z-scored over themselves."""
    complete = ctx.complete.select("sample_id", "values")
    return FT.standardize(complete)


def feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = Context(spark, data_dir)
    return FT.feature_statistics(ctx.profiles, ctx.t.genes)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = Context(spark, data_dir)
    return FT.standardize(ctx.profiles.select("sample_id", "values"))


def select_top_mad_features(spark: SparkSession, data_dir: str, k: int = 500) -> DataFrame:
    ctx = Context(spark, data_dir)
    stats = FT.feature_statistics(ctx.profiles, ctx.t.genes)
    return FT.top_mad_features(stats, k).select("feature_idx", "gene_id", "mad", "rank", "selected")


def expression_long(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = Context(spark, data_dir)
    return FT.expression_long(ctx.profiles, ctx.t.genes)


def _spectrum(spark: SparkSession, data_dir: str) -> D.PCAResult:
    data = standardized_complete(Context(spark, data_dir)).persist()
    return D.exact_pca(data, "values")


SPECTRUM_SCHEMA = T.StructType([
    T.StructField("component", T.IntegerType()), T.StructField("explained_variance", T.DoubleType()),
    T.StructField("ratio", T.DoubleType()), T.StructField("cumulative_ratio", T.DoubleType())])


def spectrum_frame(spark: SparkSession, result: D.PCAResult) -> DataFrame:
    """The listed components cover the full non-zero spectrum, so shares are of their sum."""
    ev = [float(v) for v in result.eigenvalues]
    total = 0.0
    cums = []
    for v in ev:
        total += v
        cums.append(total)
    rows = [(i + 1, v, v / total, c / total) for i, (v, c) in enumerate(zip(ev, cums))]
    return spark.createDataFrame(rows, SPECTRUM_SCHEMA)


def pca_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    return spectrum_frame(spark, _spectrum(spark, data_dir))


def components_for_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest component count whose cumulative share exceeds each threshold (null if none)."""
    spectrum = pca_spectrum(spark, data_dir)
    thresholds = spark.createDataFrame([(t,) for t in VARIANCE_THRESHOLDS], "threshold double")
    hits = (spectrum.select("component", "cumulative_ratio")
            .withColumn("threshold", F.explode(F.array(*[F.lit(t) for t in VARIANCE_THRESHOLDS])))
            .where(F.col("cumulative_ratio") > F.col("threshold"))
            .groupBy("threshold").agg(F.min("component").cast("int").alias("n_components")))
    return thresholds.join(hits, "threshold", "left")


def pca_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = Context(spark, data_dir)
    data = standardized_complete(ctx).persist()
    result = D.exact_pca(data, "values")
    return D.project(data, result, PCA_COMPONENTS).select("sample_id", "scores")


def pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = Context(spark, data_dir)
    result = _spectrum(spark, data_dir)
    comps = result.components[:, :PCA_COMPONENTS]
    rows = [(j + 1, i, float(comps[i, j])) for j in range(comps.shape[1]) for i in range(comps.shape[0])]
    frame = spark.createDataFrame(rows, "component int, feature_idx int, loading double")
    genes = ctx.measured_genes.select("feature_idx", "gene_id")
    return frame.join(broadcast_checked(genes), "feature_idx", "left").select("component", "feature_idx", "gene_id",
                                                                        "loading")


def grouped_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort (at least 11 complete profiles): z-score within the cohort, then PCA.

    One pass over the profiles builds every cohort's moments; each cohort's
    spectrum is then solved in its own task.
    """
    ctx = Context(spark, data_dir)
    data = (ctx.complete.select("sample_id", "values")
            .join(ctx.cohorts.where(F.col("cohort").isNotNull()), "sample_id"))
    return D.grouped_pca(data.select(F.col("cohort").cast("string").alias("cohort"), "values"), "cohort",
                         PCA_COMPONENTS, standardize=True, min_rows=PCA_COMPONENTS + 1)


def component_confounders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the leading expression components that disease, organ or gender explains.

    Over all samples, and for gender also within each cohort whose genders are balanced
    and within one control cohort. Cohorts need 11 complete profiles.
    """
    ctx = Context(spark, data_dir)
    known = ctx.t.tumor_samples.groupBy("sample_id").agg(
        F.max(normalize_cohort("cohort")).alias("cohort"), F.max(F.lower(trimmed("organ"))).alias("organ"),
        F.max(normalize_gender("gender")).alias("gender"))
    samples = ctx.complete.select("sample_id", "values").join(known, "sample_id")
    balanced = balanced_cohorts(ctx.t.tumor_samples).where(F.col("balanced") | (F.col("cohort") == CONTROL_COHORT))
    large = (samples.join(broadcast_checked(balanced.select("cohort")), "cohort", "left_semi")
             .groupBy("cohort").agg(F.count("*").alias("n")).where(F.col("n") > PCA_COMPONENTS).select("cohort"))
    named = lambda *names: F.create_map(*[c for name in names for c in (F.lit(name), F.col(name))])
    every = samples.select(F.lit("ALL").alias("scope"), "values", named("cohort", "organ", "gender").alias("attributes"))
    single = (samples.join(broadcast_checked(large), "cohort", "left_semi")
              .select(F.col("cohort").alias("scope"), "values", named("gender").alias("attributes")))
    return explained_by_attributes(every.unionByName(single), PCA_COMPONENTS)


def approx_pca_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    data = standardized_complete(Context(spark, data_dir)).persist()
    res = D.randomized_pca(data, PCA_COMPONENTS)
    rows = [(i + 1, float(v)) for i, v in enumerate(res.eigenvalues)]
    return spark.createDataFrame(rows, "component int, explained_variance double")


def random_projection(spark: SparkSession, data_dir: str, k: int = PROJECTION_SIZE, seed: int = 0) -> DataFrame:
    ctx = Context(spark, data_dir)
    return D.random_projection(ctx.complete.select("sample_id", "values"), k, seed=seed)


def _grouped_positions(ctx: Context) -> list[tuple[int, int]]:
    """(gene_id, feature_idx) of the distinct grouped genes that are measured, by feature_idx."""
    rows = (ctx.grouped_gene_ids.join(ctx.measured_genes.select("gene_id", "feature_idx"), "gene_id")
            .orderBy("feature_idx").collect())
    return [(r["gene_id"], r["feature_idx"]) for r in rows]


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = Context(spark, data_dir)
    genes = _grouped_positions(ctx)
    positions = [p for _, p in genes]
    means = {r["feature_idx"]: r["mean"] for r in FT.feature_moments(ctx.profiles)
             .where(F.col("feature_idx").isin(positions)).collect()}
    shift = [float(means.get(p) or 0.0) for p in positions]
    corr = FT.pairwise_correlations(ctx.profiles, positions, shift)
    ids = spark.createDataFrame([(i, g) for i, (g, _) in enumerate(genes)], "i int, gene_id bigint")
    return (corr.join(F.broadcast(ids.withColumnRenamed("i", "a").withColumnRenamed("gene_id", "gene_a")), "a")
            .join(F.broadcast(ids.withColumnRenamed("i", "b").withColumnRenamed("gene_id", "gene_b")), "b")
            .select("gene_a", "gene_b", "n", "r"))


def expression_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density of each grouped gene's expression, split by its own mutation status."""
    ctx = Context(spark, data_dir)
    genes = ctx.grouped_gene_ids.join(ctx.measured_genes.select("gene_id", "feature_idx"), "gene_id")
    values = (FT.long_values(ctx.profiles).join(broadcast_checked(genes), "feature_idx")
              .select("sample_id", "gene_id", "value"))
    hits = positive_pairs(ctx.t.mutation_calls).select("sample_id", "gene_id").withColumn("status", F.lit(1))
    labelled = (values.join(hits, ["sample_id", "gene_id"], "left")
                .withColumn("status", F.coalesce("status", F.lit(0)).cast("int")))
    return FT.kernel_density(labelled.select("gene_id", "status", "value"), ["status"]) \
        .select("gene_id", "status", "point", "x", "density")
