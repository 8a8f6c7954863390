"""Join helpers that keep broadcasts behind a size check.

A broadcast hint is only given after counting (with a limit) that the small side
really is small; beyond the bound the join is left to the planner, which picks a
sort-merge or shuffled hash join and lets adaptive execution re-plan at runtime.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 200_000
DEFAULT_EXPAND_VALUES = 100_000


def row_count_at_most(df: DataFrame, bound: int) -> int | None:
    """Row count if it is at most `bound`, else None. Reads at most bound + 1 rows."""
    n = df.limit(bound + 1).count()
    return n if n <= bound else None


def broadcast_checked(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only when the side holds at most `max_rows` rows."""
    return F.broadcast(df) if row_count_at_most(df, max_rows) is not None else df


def distinct_values(df: DataFrame, column: str, max_values: int = DEFAULT_EXPAND_VALUES) -> list | None:
    """Sorted distinct non-null values of a dimension column, or None if there are too many."""
    values = df.select(column).where(F.col(column).isNotNull()).distinct()
    rows = values.limit(max_values + 1).collect()
    if len(rows) > max_values:
        return None
    return sorted(r[0] for r in rows)


def all_values(df: DataFrame, column: str) -> list:
    """Every distinct non-null value, sorted: for values that become columns or models of their own."""
    return sorted(r[0] for r in df.select(column).where(F.col(column).isNotNull()).distinct().collect())


def expand_by(df: DataFrame, dim: DataFrame, column: str,
              max_values: int = DEFAULT_EXPAND_VALUES) -> DataFrame:
    """Give every row of `df` one copy per distinct value of `dim.column`.

    Used where the requested output is itself a product, such as every gene by
    every cohort with zero cells included. With a bounded dimension the copies
    come from exploding a literal array (a narrow projection, no join and no
    shuffle); an unexpectedly large dimension falls back to a planned join.
    """
    values = distinct_values(dim, column, max_values)
    if values is not None:
        return df.withColumn(column, F.explode(F.array(*[F.lit(v) for v in values])))
    return df.join(dim.select(column).where(F.col(column).isNotNull()).distinct(), how="cross")


def flag_membership(df: DataFrame, keys: DataFrame, on: list[str] | str, name: str) -> DataFrame:
    """Add a 0/1 column telling whether the row's key occurs in `keys`."""
    on = [on] if isinstance(on, str) else list(on)
    marks = keys.select(*on).distinct().withColumn(name, F.lit(1))
    return df.join(marks, on, "left").withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("int"))


def restrict(df: DataFrame, keys: DataFrame, on: list[str] | str, keep: bool = True) -> DataFrame:
    """Rows whose key is (or with keep=False, is not) in `keys`: a semi or anti join."""
    on = [on] if isinstance(on, str) else list(on)
    return df.join(keys.select(*on), on, "left_semi" if keep else "left_anti")


def first_of(*cols: Column) -> Column:
    return F.coalesce(*cols)
