"""Mixing sources to target weights.

Tokens are added up for each source, its target gives a repetition rate, and each
document is emitted floor(rate) times plus once more with the probability of the
fraction. That last draw hashes the document's id with a seed. Of a fixed set of
seeds each source uses the one that brings it closest to its target, so small
sources with a few long documents come out right as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.llm.tables import packed, stored
from cohortlab.operators.joins import broadcast_checked
from cohortlab.session import table_path

WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MAX_REPEATS = 2
SEEDS = 64


def word_count(text: Column) -> Column:
    """Runs of anything but space and the characters 0x09 to 0x0D; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = TOTAL_SHARE,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Target size of each source, given rows of source and source_size.

    Weights go to the sources in code point order (null last), repeating. Together
    the sources get `share` of all sizes, divided by weight; none gets more than
    `max_repeats` times its own size, and what it can't take goes to the others.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    # Sources fill up in this order as the size given for each unit of weight grows.
    by_room = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    filled = F.coalesce(F.sum("room").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    return (sizes.withColumn("weight", weight).withColumn("room", F.col("source_size") * float(max_repeats))
            .withColumn("full_at", F.col("room") / F.col("weight"))
            .withColumn("level", (F.sum("source_size").over(everything) * share - filled) / open_weight)
            .withColumn("level", F.min(F.when(F.col("level") <= F.col("full_at"), F.struct(
                "full_at", F.col("source").isNull().alias("last"), "source", "level"))).over(everything)["level"])
            .select("source", "source_size", F.least("room", F.coalesce(F.col("weight") * F.col("level"), "room"))
                    .alias("target")))


def _draw(seed: Column | int, key: str) -> Column:
    """A number from 0 to 1 for each key and seed."""
    seed = F.lit(seed) if isinstance(seed, int) else seed
    return F.pmod(F.xxhash64(F.col(key), seed), F.lit(1 << 30)) / float(1 << 30)


def mixing_plan(docs: DataFrame, size: Column, key: str = "doc_id") -> DataFrame:
    """One row for each source: source_key, source_size, target, rate and the seed of its draws."""
    sized = docs.select(F.col(key), F.col("source"), size.alias("size"))
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").cast("double").alias("source_size")))
    rates = (targets.withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
             .withColumn("source_key", source_key()).drop("source"))
    rates = stored(rates, "source-rates")
    extra = F.col("rate") - F.floor("rate")
    tries = (sized.withColumn("source_key", source_key()).join(broadcast_checked(rates), "source_key")
             .groupBy("source_key").agg(
                 *[F.first(c).alias(c) for c in ("source_size", "target", "rate")],
                 *[F.sum(F.when(_draw(k, key) < extra, F.col("size")).otherwise(0)).alias(f"_{k}") for k in range(SEEDS)]))
    missing = F.col("target") - F.floor("rate") * F.col("source_size")
    best = F.array_min(F.array(*[F.struct(F.abs(F.col(f"_{k}") - missing).alias("off"), F.lit(k).alias("seed"))
                                 for k in range(SEEDS)]))
    return stored(tries.select("source_key", "source_size", "target", "rate", best["seed"].alias("seed")), "mixing-plan")


def source_key() -> Column:
    """A join key that no null is lost by."""
    return F.struct(F.col("source").isNull().alias("missing"), F.coalesce("source", F.lit("")).alias("name"))


def count_copies(docs: DataFrame, size: Column, key: str = "doc_id") -> DataFrame:
    """Add to each document its source's `source_size` and `target`, and the `copies` that the mix takes.

    Equal ids draw alike. A document of a source without any words is not taken.
    """
    plan = mixing_plan(docs, size, key)
    extra = (_draw(F.col("seed"), key) < F.col("rate") - F.floor("rate")).cast("long")
    return (docs.withColumn("source_key", source_key()).join(broadcast_checked(plan), "source_key")
            .withColumn("copies", F.floor("rate") + extra).drop("source_key", "rate", "seed"))


def mix_sources(docs: DataFrame) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with the columns of `docs`."""
    counted = count_copies(packed(docs, "doc_id", "source", "text"), word_count(F.col("text")))
    return (counted.where("copies > 0").select("_row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select("_row.*"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return count_copies(sized, F.col("size")).select(
        "doc_id", "size", F.col("source_size").cast("long").alias("source_size"), "target",
        (F.col("copies") * F.col("size")).alias("taken"))
