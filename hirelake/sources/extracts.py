"""Scans of source extracts with their declared schemas and file order.

Rules such as "the last line per key wins" depend on the order of lines in
the source files, which a DataFrame does not keep. Every reader here adds an
``_ord`` struct column (file path, split start, position) captured at the
scan, before any shuffle. Comparing ``_ord`` values reproduces file order
across files (ranked by path), splits and partitions, and it is recomputed
identically if a task is retried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, VariantType

from hirelake import schemas

ORD = "_ord"
# Holds the whole text of a line that is no valid JSON.
MALFORMED = "_malformed"
# What stands before and after a record on its line of a JSON array.
_BEFORE_RECORD, _AFTER_RECORD = r"^\s*\[?\s*", r"\s*[\],]?\s*$"


def _with_parquet_order(df: DataFrame) -> DataFrame:
    return df.withColumn(
        ORD,
        F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.lit(0).cast("long").alias("block"),
            F.col("_metadata.row_index").alias("row"),
        ),
    )


def _with_split_order(df: DataFrame) -> DataFrame:
    # Text formats expose no row index; within one split rows are read in
    # file order, so the split start plus a per-task increasing id orders them.
    return df.withColumn(
        ORD,
        F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("row"),
        ),
    )


def _bind_by_name(df: DataFrame, schema: StructType) -> DataFrame:
    present = set(df.columns)
    cols = [
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ]
    return df.select(*cols, ORD)


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    A single extract file with one row group scans as one task; the date
    rule and the other per-line work then run on one core. Hash
    partitioning on the file position (captured before the shuffle, so file
    order is kept) lets every core take part; unlike a round-robin
    repartition it is deterministic on retry without sorting every row
    first. Large extracts already split into many tasks and are left as
    they are.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, F.col(ORD))
    return df


def read_parquet_extract(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A Parquet extract, fields bound by name, with ``_ord``."""
    return spread(_bind_by_name(_with_parquet_order(spark.read.schema(schema).parquet(path)), schema))


def read_csv_extract(spark: SparkSession, path: str, schema: StructType,
                     multiline: bool = True, empty_as_blank: bool = True) -> DataFrame:
    """A CSV extract with a header row; quoted commas and newlines allowed.

    Fields are bound by header name. An empty field reads as '' (not NULL)
    when `empty_as_blank`, as a csv.DictReader-style loader would see it.
    `multiline=False` lets large files split across tasks when no field
    holds a newline.
    """
    df = (
        spark.read.option("header", True).option("escape", '"')
        .option("multiLine", multiline).option("mode", "PERMISSIVE")
        .option("inferSchema", False)
        .csv(path)
    )
    df = _bind_by_name(_with_split_order(df), schema)
    if empty_as_blank:
        df = df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in schemas.columns(schema)], ORD)
    return df


def read_json_array_extract(spark: SparkSession, path: str, schema: StructType,
                            variant_fields: tuple[str, ...] = ()) -> DataFrame:
    """A file, or the parts of one in a folder, holding one top-level JSON array of records.

    Fields named in `variant_fields` may hold any JSON value; they are kept
    as compact JSON text, with JSON null for an absent field.

    An array with each record on its own line is read in splits by many
    tasks; one laid out otherwise takes one task per file.
    """
    read_schema = StructType([
        f if f.name not in variant_fields else StructField(f.name, VariantType(), True)
        for f in schema.fields
    ])
    record = F.regexp_replace(F.regexp_replace("value", _BEFORE_RECORD, ""), _AFTER_RECORD, "")
    lines = _with_split_order(spark.read.text(path)).select(record.alias("record"), ORD)
    lines = lines.where("record != ''")
    one_record = F.col("record").startswith("{") & (F.json_array_length(F.concat(F.lit("["), "record", F.lit("]"))) == 1)
    if lines.where(~F.coalesce(one_record, F.lit(False))).isEmpty():
        df = lines.select(F.from_json("record", read_schema).alias("record"), ORD).select("record.*", ORD)
    else:
        df = _with_split_order(spark.read.option("multiLine", True).schema(read_schema).json(path))
    for name in variant_fields:
        df = df.withColumn(name, F.coalesce(F.to_json(F.col(name)), F.lit("null")))
    return _bind_by_name(df, schema)


def read_json_lines_extract(spark: SparkSession, path: str, schema: StructType,
                            corrupt_column: str | None = None) -> DataFrame:
    """A JSON Lines extract, one record per line; blank lines are skipped.

    With `corrupt_column`, a line that is not valid JSON is kept with all
    fields NULL and its text in that column, so a loader can reject it.
    """
    read_schema = schema
    reader = spark.read
    if corrupt_column:
        read_schema = StructType(schema.fields + [StructField(corrupt_column, StringType(), True)])
        reader = reader.option("columnNameOfCorruptRecord", corrupt_column)
    df = _with_split_order(reader.schema(read_schema).json(path))
    out = _bind_by_name(df, read_schema)
    if corrupt_column:
        # Spark keeps fields parsed before the error; a bad line keeps none.
        bad = F.col(corrupt_column).isNotNull()
        out = out.select(*[F.when(~bad, F.col(c)).alias(c) for c in schemas.columns(schema)],
                         corrupt_column, ORD)
    return out


def read_extract(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the named extract (a key of schemas.EXTRACTS) from Parquet."""
    return read_parquet_extract(spark, path, schemas.EXTRACTS[name])


def read_extracts(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All five extracts from `folder`, each stored as ``<name>.parquet``."""
    folder = folder.rstrip("/")
    return {name: read_extract(spark, f"{folder}/{name}.parquet", name) for name in schemas.EXTRACTS}


# File names of the original extracts, by extract name.
SOURCE_FILES = {
    "job_postings": "jobs.csv",
    "candidate_profiles": "candidates.json",
    "education_records": "education.csv",
    "job_applications": "applications.csv",
    "workflow_events": "workflow_events.jsonl",
}


def read_source_files(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The five extracts from their original files in `folder`.

    CSV files have a header row (fields bound by name, empty fields read as
    ''), candidates are one JSON array whose skills may hold any JSON value,
    and events are JSON Lines; a line that is not valid JSON reads with all
    fields NULL and its text in MALFORMED, so the loader rejects it whole.
    """
    folder = folder.rstrip("/")
    return {
        "job_postings": read_csv_extract(spark, f"{folder}/{SOURCE_FILES['job_postings']}", schemas.JOB_POSTINGS),
        "candidate_profiles": read_json_array_extract(
            spark, f"{folder}/{SOURCE_FILES['candidate_profiles']}", schemas.CANDIDATE_PROFILES,
            variant_fields=("skills",)),
        "education_records": read_csv_extract(
            spark, f"{folder}/{SOURCE_FILES['education_records']}", schemas.EDUCATION_RECORDS),
        "job_applications": read_csv_extract(
            spark, f"{folder}/{SOURCE_FILES['job_applications']}", schemas.JOB_APPLICATIONS),
        "workflow_events": read_json_lines_extract(
            spark, f"{folder}/{SOURCE_FILES['workflow_events']}", schemas.WORKFLOW_EVENTS,
            corrupt_column=MALFORMED),
    }
