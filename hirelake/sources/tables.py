"""Versioned Parquet tables with all-or-nothing commits.

Plain Parquet has no transactions, so a job that fails half-way through an
overwrite would leave a table that is neither old nor new. Each table here is
a folder of immutable *segments* plus a log of numbered commit files:

    <root>/<table>/data/segment=<id>/...        Parquet written by Spark
    <root>/<table>/_commits/<version>.json      which segments form a version

A write first lays down a new segment with an ordinary DataFrame write, then
publishes a commit file by an atomic rename. Readers use the highest
committed version, so at every moment a table reads as one complete version.
A write that dies before its rename leaves an unreferenced segment that no
reader sees, and rerunning the job needs no cleanup. Overwrites publish a
version with a single new segment; appends publish the previous segments
plus the new one, so an append never rewrites stored rows. Old segments are
kept, which also keeps DataFrames built on an older version readable.

`replace` publishes new rows for some values of a partition column: older
segments keep their other rows, and reads skip the folders of the replaced
values. `sources.keyed` uses it so that a load rewrites only the part of a
keyed table that it touches.

One writer per table is assumed; a second writer racing for the same
version number fails on the rename instead of losing data.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

SEGMENT = "segment"
# Partition column of keyed tables (see sources.keyed); reads leave it out.
BUCKET = "bucket"


class TableStore:
    """Named tables under one root folder (any Hadoop-compatible file system)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(self._conf)
        self._staged: list[str] = []
        self._written: dict[str, list[str]] = {}

    # -- layout -----------------------------------------------------------
    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _commit_dir(self, name: str) -> str:
        return f"{self.table_path(name)}/_commits"

    def _data_dir(self, name: str) -> str:
        return f"{self.table_path(name)}/data"

    # -- commit log -------------------------------------------------------
    def current(self, name: str) -> dict | None:
        """The latest commit record of `name`, or None if never written."""
        path = self._Path(self._commit_dir(name))
        if not self._fs.exists(path):
            return None
        names = [s.getPath().getName() for s in self._fs.listStatus(path)]
        versions = sorted(n for n in names if n.endswith(".json") and not n.startswith("."))
        if not versions:
            return None
        stream = self._fs.open(self._Path(f"{self._commit_dir(name)}/{versions[-1]}"))
        try:
            reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
        finally:
            stream.close()
        return json.loads("\n".join(lines))

    def exists(self, name: str) -> bool:
        return self.current(name) is not None

    def mark(self, name: str) -> dict:
        """What the current version of `name` consists of, for `added_since`."""
        record = self.current(name)
        return {"segments": record["segments"], "replaced": len(record.get("replaced", []))}

    def added_since(self, name: str, mark: dict | None) -> list[str] | None:
        """The segments that were added to `name` since `mark`; None when older rows changed as well."""
        now = self.mark(name)
        if mark is None or now["replaced"] != mark["replaced"] or not set(mark["segments"]) <= set(now["segments"]):
            return None
        return [s for s in now["segments"] if s not in mark["segments"]]

    def schema(self, name: str) -> StructType:
        """All stored columns of `name`, its bucket included."""
        return StructType.fromJson(json.loads(self.current(name)["schema"]))

    def _publish(self, name: str, record: dict) -> None:
        commit_dir = self._commit_dir(name)
        self._fs.mkdirs(self._Path(commit_dir))
        tmp = self._Path(f"{commit_dir}/.pending-{uuid.uuid4().hex}")
        out = self._fs.create(tmp, False)
        try:
            out.write(bytearray(json.dumps(record, sort_keys=True).encode("utf-8")))
        finally:
            out.close()
        final = self._Path(f"{commit_dir}/{record['version']:012d}.json")
        if not self._fs.rename(tmp, final):
            raise RuntimeError(f"table {name}: version {record['version']} was committed by another writer")

    # -- reads ------------------------------------------------------------
    def read(self, name: str, schema: StructType | None = None, segments: Iterable[str] | None = None) -> DataFrame:
        """The current version of `name`; an empty DataFrame of `schema` if absent.

        `segments` limits it to the rows that these segments hold.
        """
        record = self.current(name)
        if record is None:
            if schema is None:
                raise FileNotFoundError(f"table {name} has no committed version")
            return self.spark.createDataFrame([], schema)
        stored = StructType.fromJson(json.loads(record["schema"]))
        target = schema or StructType([f for f in stored if f.name != BUCKET])
        wanted = record["segments"] if segments is None else sorted(set(record["segments"]) & set(segments))
        if not wanted:
            return self.spark.createDataFrame([], target)
        read_schema = StructType(list(stored.fields) + [StructField(SEGMENT, StringType(), True)])
        data_dir = self._data_dir(name)
        paths = [f"{data_dir}/{SEGMENT}={seg}" for seg in wanted]
        df = self.spark.read.schema(read_schema).option("basePath", data_dir).parquet(*paths)
        for old in record.get("replaced", []):
            values = [F.lit(v).cast(stored[old["column"]].dataType) for v in old["values"]]
            gone = F.col(SEGMENT).isin(old["segments"]) & F.col(old["column"]).isin(values)
            df = df.where(~F.coalesce(gone, F.lit(False)))
        stored_types = {f.name: f.dataType.simpleString() for f in stored.fields}

        def column(f):
            if f.name not in stored_types:
                return F.lit(None).cast(f.dataType).alias(f.name)
            if stored_types[f.name] == f.dataType.simpleString():
                return F.col(f.name)
            return F.col(f.name).cast(f.dataType).alias(f.name)

        return df.select(*[column(f) for f in target.fields])

    # -- writes -----------------------------------------------------------
    def _write_segment(self, name: str, df: DataFrame, version: int,
                       partition_by: list[str] | None) -> str:
        segment = f"{version:012d}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self._data_dir(name)}/{SEGMENT}={segment}")
        self._written.setdefault(name, []).append(segment)
        return segment

    def overwrite(self, name: str, df: DataFrame, partition_by: list[str] | None = None,
                  meta: dict | None = None) -> dict:
        """Replace `name` with the rows of `df` as one new version."""
        prior = self.current(name)
        version = (prior["version"] if prior else 0) + 1
        segment = self._write_segment(name, df, version, partition_by)
        record = {
            "version": version, "segments": [segment], "schema": df.schema.json(),
            "partition_by": list(partition_by or []), "meta": meta or {},
        }
        self._publish(name, record)
        return record

    def append(self, name: str, df: DataFrame, partition_by: list[str] | None = None,
               meta: dict | None = None) -> dict:
        """Add the rows of `df` to `name` as one new version."""
        prior = self.current(name)
        version = (prior["version"] if prior else 0) + 1
        if prior is not None and partition_by is None:
            partition_by = prior["partition_by"]
        segment = self._write_segment(name, df, version, partition_by)
        record = {
            "version": version,
            "segments": (prior["segments"] if prior else []) + [segment],
            "schema": df.schema.json(), "partition_by": list(partition_by or []),
            "replaced": prior.get("replaced", []) if prior else [],
            "meta": {**(prior["meta"] if prior else {}), **(meta or {})},
        }
        self._publish(name, record)
        return record

    def replace(self, name: str, df: DataFrame, column: str, values: Iterable[object],
                meta: dict | None = None) -> dict:
        """Replace the rows of `name` that hold `values` in partition column `column` by those of `df`."""
        prior = self.current(name)
        segment = self._write_segment(name, df, prior["version"] + 1, prior["partition_by"])
        gone = {"segments": prior["segments"], "column": column, "values": sorted(str(v) for v in values)}
        record = {**prior, "version": prior["version"] + 1, "segments": [*prior["segments"], segment],
                  "schema": df.schema.json(), "replaced": [*prior.get("replaced", []), gone],
                  "meta": {**prior["meta"], **(meta or {})}}
        self._publish(name, record)
        return record

    def stage_append(self, name: str, df: DataFrame, partition_by: list[str] | None = None,
                     meta: dict | None = None) -> dict:
        """Write `df` as a new segment of `name` without publishing it.

        Returns the commit record that `publish` makes visible. Until then
        readers keep seeing the prior version; `read_segment` reads the
        staged rows alone.
        """
        prior = self.current(name)
        version = (prior["version"] if prior else 0) + 1
        if prior is not None and partition_by is None:
            partition_by = prior["partition_by"]
        segment = self._write_segment(name, df, version, partition_by)
        return {
            "version": version,
            "segments": (prior["segments"] if prior else []) + [segment],
            "schema": df.schema.json(), "partition_by": list(partition_by or []),
            "replaced": prior.get("replaced", []) if prior else [],
            "meta": {**(prior["meta"] if prior else {}), **(meta or {})},
            "staged": segment,
        }

    def read_segment(self, name: str, record: dict) -> DataFrame:
        """The rows of the segment staged in `record`."""
        one = {**record, "segments": [record["staged"]]}
        stored = StructType.fromJson(json.loads(one["schema"]))
        read_schema = StructType(list(stored.fields) + [StructField(SEGMENT, StringType(), True)])
        data_dir = self._data_dir(name)
        df = self.spark.read.schema(read_schema).option("basePath", data_dir).parquet(
            f"{data_dir}/{SEGMENT}={record['staged']}")
        return df.select(*stored.fieldNames())

    def publish(self, name: str, record: dict) -> dict:
        """Make a staged version visible."""
        record = {k: v for k, v in record.items() if k != "staged"}
        self._publish(name, record)
        return record

    def stage(self, df: DataFrame, label: str) -> DataFrame:
        """Write `df` once to a scratch table of this store and read it back.

        Used to materialize an expensive intermediate result (such as parsed
        extract lines) that several later jobs read: it is computed once,
        its lineage is cut, and the copy sits in the shared folder, so it
        survives the loss of an executor. `drop_staged` removes the copies
        this store object made.
        """
        path = f"{self.root}/_staging/{label}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(path)
        self._staged.append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop_staged(self) -> None:
        """Delete the scratch tables written by `stage` on this object."""
        for path in self._staged:
            self._fs.delete(self._Path(path), True)
        self._staged = []

    def compact(self, name: str, layout: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> dict:
        """Rewrite the current version of `name` as one segment, so that reads list fewer folders.

        `layout` may distribute the rows for the write.
        """
        prior = self.current(name)
        partitions = [c for c in prior["partition_by"] if c != BUCKET]
        meta = {k: v for k, v in prior["meta"].items() if k != "buckets"}
        return self.overwrite(name, layout(self.read(name)), partitions, meta)

    def drop_old_versions(self, name: str) -> list[str]:
        """Delete what this object wrote for earlier versions of `name`.

        Returns the folders of earlier versions that other runs wrote. They
        are left to the owner of the warehouse, who may still read them.
        """
        current = set(self.current(name)["segments"])
        for segment in [s for s in self._written.get(name, []) if s not in current]:
            self._fs.delete(self._Path(f"{self._data_dir(name)}/{SEGMENT}={segment}"), True)
            self._written[name].remove(segment)
        folders = [s.getPath() for s in self._fs.listStatus(self._Path(self._data_dir(name)))]
        return [str(f) for f in folders if f.getName().removeprefix(f"{SEGMENT}=") not in current]
