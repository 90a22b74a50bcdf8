"""Keyed and keyless merges of an incoming batch into a stored table.

These are the write rules of the raw and warehouse tables, expressed as
DataFrame transformations that return the new contents (or the rows to
append); callers write the result with the table store. None of them
collects data to the driver.

Ordering: incoming rows carry an order column (file position, see
``sources.extracts``). Stored rows always rank before incoming rows, so
"first value" means the stored one when the key already exists.

Scale notes: the keyed merges are one aggregation on the key whose
aggregate functions (``min_by``/``max_by`` over structs) combine partially
on the map side, so a key repeated on a third of all lines still arrives at
its reducer as one partial row per map task. Keyless appends number the
copies of a row in bounded windows and keep those above the stored count; no
group of identical rows is ever held in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from hirelake.session import ts_literal

_RANK = "_merge_rank"


def _rank(layer: int, order: Column | None) -> Column:
    if order is None:
        order = F.lit(None)
    return F.struct(F.lit(layer).alias("layer"), order.alias("pos"))


def grouped(df: DataFrame, key: Sequence[str]) -> GroupedData:
    """`df` grouped by `key`, and by a hash of it when it starts with a text.

    Aggregates of texts and structs are computed on sorted rows. Ids differ only
    in their last characters, so comparing them takes long; their hashes differ
    at once and decide the order without a look at the ids.
    """
    if isinstance(df.schema[key[0]].dataType, StringType):
        return df.withColumn("_hash", F.xxhash64(*key)).groupBy("_hash", *key)
    return df.groupBy(*key)


def upsert(stored: DataFrame | None, incoming: DataFrame, key: Sequence[str],
           update_cols: Sequence[str], keep_cols: Sequence[str], order_col: str,
           run_ts: object, created_col: str = "created_at",
           updated_col: str | None = "updated_at") -> DataFrame:
    """Keyed upsert (INSERT ... ON CONFLICT (key) DO UPDATE SET update_cols).

    Per key: `update_cols` take the value of the key's last incoming row
    (NULLs included), or the stored value when the batch lacks the key;
    `keep_cols` keep the stored value, else the first incoming row's.
    `created_col` is kept from the stored row, else `run_ts`; `updated_col`
    becomes `run_ts` for every key the batch holds, changed or not. Stored
    rows whose key the batch lacks are returned unchanged.
    """
    key = list(key)
    update_cols, keep_cols = list(update_cols), list(keep_cols)
    ts = ts_literal(run_ts)
    inc = incoming.select(
        *key, *update_cols, *keep_cols,
        ts.alias(created_col),
        *( [ts.alias(updated_col)] if updated_col else [] ),
        _rank(1, F.col(order_col)).alias(_RANK),
    )
    if stored is not None:
        st = stored.select(
            *key, *update_cols, *keep_cols, F.col(created_col),
            *( [F.col(updated_col)] if updated_col else [] ),
            _rank(0, F.lit(None).cast(inc.schema[_RANK].dataType["pos"].dataType)).alias(_RANK),
        )
        both = st.unionByName(inc)
    else:
        both = inc
    last = F.struct(*update_cols, *([updated_col] if updated_col else []))
    first = F.struct(*keep_cols, created_col)
    merged = grouped(both, key).agg(
        F.max_by(last, F.col(_RANK)).alias("_last"),
        F.min_by(first, F.col(_RANK)).alias("_first"),
    )
    out_cols = [F.col(k) for k in key]
    out_cols += [F.col(f"_last.{c}").alias(c) for c in update_cols]
    out_cols += [F.col(f"_first.{c}").alias(c) for c in keep_cols]
    out_cols.append(F.col(f"_first.{created_col}").alias(created_col))
    if updated_col:
        out_cols.append(F.col(f"_last.{updated_col}").alias(updated_col))
    return merged.select(*out_cols)


def first_per_key(df: DataFrame, key: Sequence[str], order_col: str,
                  value_cols: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the values of its first row by `order_col`."""
    key = list(key)
    if value_cols is None:
        value_cols = [c for c in df.columns if c not in key]
    value_cols = list(value_cols)
    if not value_cols:
        return df.select(*key).distinct()
    agg = grouped(df, key).agg(
        F.min_by(F.struct(*value_cols), F.col(order_col)).alias("_first"))
    return agg.select(*key, *[F.col(f"_first.{c}").alias(c) for c in value_cols])


def complete_key(key: Sequence[str]) -> Column:
    """True when no key column is NULL."""
    cond = F.lit(True)
    for k in key:
        cond = cond & F.col(k).isNotNull()
    return cond


def insert_missing(stored: DataFrame | None, incoming: DataFrame, key: Sequence[str],
                   order_col: str, value_cols: Sequence[str],
                   extra_join_keys: Sequence[str] = ()) -> DataFrame:
    """Rows to append for INSERT ... ON CONFLICT (key) DO NOTHING.

    Only complete keys take part (SQL treats NULLs as distinct, so a row
    with a NULL key column never conflicts; see `append_new` for those).
    Within the batch the first row per key wins; keys already stored are
    skipped. `extra_join_keys` are columns functionally dependent on the key
    (such as a partition date) added to the anti join so that it only reads
    the stored partitions the batch touches.
    """
    key = list(key)
    join_keys = key + list(extra_join_keys)
    firsts = first_per_key(incoming.where(complete_key(key)), join_keys, order_col,
                           [c for c in value_cols if c not in join_keys])
    if stored is None:
        return firsts
    return firsts.join(stored.where(complete_key(key)).select(*join_keys), join_keys, "left_anti")


def append_new(stored: DataFrame | None, incoming: DataFrame, columns: Sequence[str],
               order_col: str) -> DataFrame:
    """Rows of `incoming` in surplus over `stored`, as multisets on `columns`.

    NULLs compare equal. A replay of rows already stored adds nothing; extra
    copies beyond those stored are added. `order_col` is the incoming rows'
    file position, see `occurrence_numbers`.
    """
    columns = list(columns)
    if stored is None:
        return incoming.select(*columns)
    counts = stored.groupBy(F.struct(*columns).alias("_row")).agg(F.count(F.lit(1)).alias("_stored"))
    numbered = occurrence_numbers(incoming.select(*columns, order_col), columns, order_col, "_copy")
    return (numbered.withColumn("_row", F.struct(*columns)).join(counts, "_row", "left")
            .where(F.col("_copy") > F.coalesce("_stored", F.lit(0))).select(*columns))


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows of `df` for which `predicate` is not true (NULL keeps the row)."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


def add_missing_columns(df: DataFrame, defaults: dict[str, tuple[object, str]]) -> DataFrame:
    """ALTER TABLE ADD COLUMN IF NOT EXISTS ... DEFAULT, as a projection.

    `defaults` maps a column name to (default value, Spark SQL type). Columns
    already present are left as they are.
    """
    for name, (value, dtype) in defaults.items():
        if name not in df.columns:
            df = df.withColumn(name, F.lit(value).cast(dtype))
    return df


# Lines per chunk when numbering copies: bounds every window partition.
CHUNK_ROWS = 1 << 20


def occurrence_numbers(df: DataFrame, columns: Sequence[str], order_col: str,
                       out_col: str = "occurrence") -> DataFrame:
    """Number rows that are equal on `columns` (NULLs equal) 1, 2, ... in order.

    A direct ``row_number() OVER (PARTITION BY columns ORDER BY order)``
    would put a group of identical rows, which may be a large share of the
    input, into one task. Instead rows are cut into chunks of consecutive
    file positions: copies are numbered within (group, chunk), and each
    chunk adds the count of the group's earlier chunks. Every window then
    holds at most CHUNK_ROWS rows or one row per chunk, whatever the skew.

    `order_col` must be the struct written by ``sources.extracts`` (fields
    file, block, row) or any struct with the same fields.
    """
    group = F.struct(*[F.col(c) for c in columns])
    chunk = F.struct(
        F.col(f"{order_col}.file").alias("file"),
        F.col(f"{order_col}.block").alias("block"),
        F.floor(F.col(f"{order_col}.row") / F.lit(CHUNK_ROWS)).alias("n"),
    )
    tagged = df.withColumn("_group", group).withColumn("_chunk", chunk)
    within = tagged.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_group", "_chunk").orderBy(F.col(order_col))))
    counts = tagged.groupBy("_group", "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_before",
        F.coalesce(
            F.sum("_n").over(Window.partitionBy("_group").orderBy("_chunk")
                             .rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_group", "_chunk", "_before")
    return (
        within.join(offsets, ["_group", "_chunk"])
        .withColumn(out_col, (F.col("_before") + F.col("_rn")).cast("int"))
        .drop("_group", "_chunk", "_rn", "_before")
    )


def stable_key(columns: Sequence[str], occurrence_col: str = "occurrence") -> Column:
    """Text key from row values, times to the microsecond, and copy number; equal inputs give equal keys."""
    payload = F.to_json(F.struct(*[F.col(c) for c in columns], F.col(occurrence_col)),
                        {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"})
    return F.sha2(payload, 256)


def unique_row_id(prefix: str) -> Column:
    """Row id unique within one write: `prefix` plus a partition-local counter."""
    return F.concat(F.lit(prefix + "-"), F.monotonically_increasing_id().cast("string"))
