"""Reusable column expressions.

All of these are built-in Spark SQL expressions, so they stay inside whole-stage
code generation. The one exception is `format_sig5`, a small Arrow-batched helper
for Python's shortest significant-digit format, used only when writing text.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Median absolute deviation of a normal law, used to scale MAD to a standard deviation.
MAD_NORMAL_SCALE = 0.6744897501960817


def trimmed(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, new lines)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def normalize_cohort(c: Column | str) -> Column:
    """Cohort acronym: trimmed and upper-cased; null stays null."""
    return F.upper(trimmed(c))


def normalize_gender(c: Column | str) -> Column:
    """Gender: trimmed and lower-cased; null stays null."""
    return F.lower(trimmed(c))


def split_list(c: Column | str, sep: str = "-") -> Column:
    """Split a separated list, trim every item and drop empty items."""
    items = F.transform(F.split(_col(c), sep), lambda x: trimmed(x))
    return F.filter(items, lambda x: x != F.lit(""))


def hash_order_key(purpose: str, seed: Column | str | int, key: Column | str) -> Column:
    """Seeded, partition-independent ordering key: md5 of 'purpose:seed:key' in hex."""
    seed_col = F.lit(seed) if isinstance(seed, int) else _col(seed)
    return F.md5(F.concat_ws(":", F.lit(purpose), seed_col.cast("string"), _col(key).cast("string")))


def hash_unit(key: Column) -> Column:
    """A uniform number in [0, 1) from the first 8 hex digits of an md5 key."""
    return F.conv(F.substring(key, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def composite_key(*cols: Column | str, sep: str = "_") -> Column:
    return F.concat_ws(sep, *[_col(c).cast("string") for c in cols])


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as double, null when the denominator is zero or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def tiered_budget(m: Column) -> Column:
    """Components by minority-class size: 100 above 500, 50 above 250, else 30."""
    return F.when(m > 500, 100).when(m > 250, 50).otherwise(30).cast("int")


def smooth_budget(m: Column, n: Column) -> Column:
    """floor(5 * sqrt(m) * (n / 7000) ^ (1/6))."""
    return F.floor(F.lit(5.0) * F.sqrt(m.cast("double")) * F.pow(n.cast("double") / F.lit(7000.0), F.lit(1.0 / 6.0))).cast("int")


def budget_cap(n: Column) -> Column:
    """350 when n * 0.8 * 2/3 exceeds 350, else floor(0.8 * n - 1)."""
    nd = n.cast("double")
    return F.when(nd * F.lit(0.8) * F.lit(2.0) / F.lit(3.0) > F.lit(350.0), F.lit(350)) \
        .otherwise(F.floor(F.lit(0.8) * nd - F.lit(1.0))).cast("int")


def grid_edge_status(value: Column, grid_min: Column, grid_max: Column) -> Column:
    """'min' or 'max' when a search ended on the edge of its grid, else 'OK' (one value gives 'min')."""
    return F.when(value == grid_min, "min").when(value == grid_max, "max").otherwise("OK")


def sign_of(c: Column) -> Column:
    return F.signum(c).cast("int")


def _format_sig5_values(values: pd.Series) -> pd.Series:
    return values.map(lambda v: "" if v is None or pd.isna(v) else format(float(v), ".5g"))


@F.pandas_udf(T.StringType())
def format_sig5(values: pd.Series) -> pd.Series:
    """Five significant digits in shortest form ('%.5g'); null becomes an empty field."""
    return _format_sig5_values(values)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
