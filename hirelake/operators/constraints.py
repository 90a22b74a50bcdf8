"""Table constraints as checks that return the offending rows.

Parquet enforces no keys, NOT NULL or foreign keys, so each constraint is a
job that finds its violations; loaders route them to quarantine and checks
report them. Nothing here mutates data.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.session import staged

# Largest set of unknown reference keys that is broadcast to the executors.
# Above it, the child rows are joined with a shuffle instead.
BROADCAST_KEY_LIMIT = 1_000_000

# Writes a DataFrame under a name and returns it as read back.
Stage = Callable[[DataFrame, str], DataFrame]


def duplicate_keys(df: DataFrame, key: Sequence[str], count_col: str = "cnt") -> DataFrame:
    """Key values held by more than one row; rows with a NULL key column are ignored."""
    key = list(key)
    cond = F.lit(True)
    for k in key:
        cond = cond & F.col(k).isNotNull()
    return (df.where(cond).groupBy(*key).agg(F.count(F.lit(1)).alias(count_col))
            .where(F.col(count_col) > 1))


def missing_required(df: DataFrame, required: Sequence[str]) -> Column:
    """True for rows where any required column is NULL ('' counts as present)."""
    cond = F.lit(False)
    for c in required:
        cond = cond | F.col(c).isNull()
    return cond


def null_counts(df: DataFrame, table_name: str, required: Sequence[str]) -> DataFrame:
    """One row per required column: (table_name, column_name, null_lines)."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required])
    stack = ", ".join(f"'{c}', `{c}`" for c in required)
    return agg.selectExpr(f"stack({len(required)}, {stack}) as (column_name, null_lines)") \
        .select(F.lit(table_name).alias("table_name"), "column_name", "null_lines")


def unknown_keys(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Distinct non-null `child_col` values that `parent_col` does not hold.

    The child is reduced to its distinct keys first (a partial aggregation,
    so a key held by a large share of child rows costs one row per map
    task), and only those keys meet the parent.
    """
    keys = child.where(F.col(child_col).isNotNull()).select(F.col(child_col).alias("_ref")).distinct()
    parents = parent.where(F.col(parent_col).isNotNull()).select(F.col(parent_col).alias("_ref"))
    return keys.join(parents, "_ref", "left_anti")


def split_by_key_set(child: DataFrame, child_col: str, keys: DataFrame, key_col: str,
                     broadcast_limit: int = BROADCAST_KEY_LIMIT, stage: Stage = staged) -> tuple[DataFrame, DataFrame]:
    """Split `child` into (rows whose `child_col` is not in `keys`, rows whose it is).

    The key set is written once, by `stage`, and counted. When it has at most `broadcast_limit`
    keys it is broadcast, so child rows are filtered where they are, never
    shuffled by a possibly skewed key; above the limit both halves use
    shuffle joins (with adaptive skew splitting).
    """
    key_set = stage(keys.select(F.col(key_col).alias("_ref")).distinct(), "keys")
    n_keys = key_set.count()
    side = F.broadcast(key_set) if n_keys <= broadcast_limit else key_set
    cond = F.col(child_col) == F.col("_ref")
    return child.join(side, cond, "left_anti"), child.join(side, cond, "left_semi")


def split_by_reference(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str,
                       broadcast_limit: int = BROADCAST_KEY_LIMIT,
                       stage: Stage = staged) -> tuple[DataFrame, DataFrame]:
    """Split `child` into (rows whose reference exists, orphan rows).

    A NULL reference counts as existing here; required-field checks deal
    with it. The orphan keys are found on distinct keys (see `unknown_keys`)
    and then split off with `split_by_key_set`.
    """
    unknown = unknown_keys(child, child_col, parent, parent_col)
    return split_by_key_set(child, child_col, unknown, "_ref", broadcast_limit, stage)
