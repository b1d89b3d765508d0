"""Warehouse tables on plain Parquet with atomic commits.

Plain Parquet has no transactions: overwriting a path that the same plan reads
fails and can leave it empty, and a failed overwrite loses the old rows. So each
table is a list of immutable Parquet segments, and a commit is a new numbered
entry in the table's ``_log`` folder naming the segments that make up the table.

* An append writes its rows to a new segment, then commits ``old + [new]``.
* A replace writes a new segment, then commits ``[new]``; readers of the old
  version keep working, and a failed write leaves the old version current.
* A commit creates its log entry with create-if-absent, so two writers cannot
  both commit the same version (one writer per table is assumed anyway).

A warehouse may be *seeded* from a folder of ``<table>.parquet`` files: until a
table's first commit, its content is the seed file, which is only ever read.

Paths go through the Hadoop FileSystem of the session, so the root can be any
shared file system the cluster uses (HDFS, object stores, local disk in tests).
"""

from __future__ import annotations

import hashlib
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stockroom import schemas

_LOG = "_log"


class HadoopFS:
    """The few file-system calls the warehouse needs, through the session's Hadoop config."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self._conf), p

    def exists(self, path: str) -> bool:
        fs, p = self._path(path)
        return bool(fs.exists(p))

    def list_names(self, path: str) -> list[str]:
        fs, p = self._path(path)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p)]

    def read_text(self, path: str) -> str:
        fs, p = self._path(path)
        stream = fs.open(p)
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a new file; fails if it already exists."""
        fs, p = self._path(path)
        out = fs.create(p, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()


def scratch_root(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the cluster's shared checkpoint folder (``spark.checkpoint.dir``)."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for warehouse runs")
    return f"{base.rstrip('/')}/stockroom/{purpose}-{uuid.uuid4().hex[:12]}"


class Warehouse:
    """Named tables with declared schemas under ``root``, optionally seeded read-only."""

    def __init__(self, spark: SparkSession, root: str, seed: str | None = None,
                 tables: dict[str, T.StructType] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed = seed.rstrip("/") if seed else None
        self.tables = dict(schemas.TABLES)
        self.tables.update(schemas.INPUTS)
        if tables:
            self.tables.update(tables)
        self.fs = HadoopFS(spark)

    # -- layout ---------------------------------------------------------------
    def _log_dir(self, name: str) -> str:
        return f"{self.root}/{name}/{_LOG}"

    def _version(self, name: str) -> tuple[int, list[str]] | None:
        entries = [n for n in self.fs.list_names(self._log_dir(name)) if n.endswith(".json")]
        if not entries:
            return None
        latest = max(entries, key=lambda n: int(n.split(".")[0]))
        body = json.loads(self.fs.read_text(f"{self._log_dir(name)}/{latest}"))
        return int(latest.split(".")[0]), list(body["segments"])

    def segments(self, name: str) -> list[str]:
        """Files or folders that currently make up the table (empty if it does not exist)."""
        current = self._version(name)
        if current is not None:
            return current[1]
        if self.seed:
            path = f"{self.seed}/{name}.parquet"
            if self.fs.exists(path):
                return [path]
        return []

    def version(self, name: str) -> int:
        """Number of the table's latest commit (0 before the first)."""
        current = self._version(name)
        return current[0] if current else 0

    def segments_at(self, name: str, version: int) -> list[str]:
        """Segments of an earlier commit; version 0 is the table before its first commit."""
        if version == 0:
            if self.seed and self.fs.exists(f"{self.seed}/{name}.parquet"):
                return [f"{self.seed}/{name}.parquet"]
            return []
        body = json.loads(self.fs.read_text(f"{self._log_dir(name)}/{version:020d}.json"))
        return list(body["segments"])

    def restore(self, name: str, version: int) -> None:
        """Make an earlier commit current again (a new commit with its segments)."""
        self._commit(name, self.segments_at(name, version), f"restore {version}")

    def read_paths(self, name: str, paths: list[str]) -> DataFrame:
        """Rows of some segments of a table, with its declared schema."""
        if not paths:
            return self.spark.createDataFrame([], self.tables[name])
        return self.spark.read.schema(self.tables[name]).parquet(*paths)

    def exists(self, name: str) -> bool:
        return self._version(name) is not None or bool(self.segments(name))

    def schema(self, name: str) -> T.StructType:
        return self.tables[name]

    # -- per-symbol summaries -----------------------------------------------------
    def _summary_path(self, name: str, segment: str) -> str:
        return f"{self.root}/_summaries/{name}/{hashlib.sha1(segment.encode()).hexdigest()}"

    def latest_by_symbol(self, name: str) -> DataFrame:
        """Per symbol_id of a fact table: ``last_date`` (newest ``date_actual``),
        ``last_date_id`` (greatest ``date_id``), ``odd_keys`` (each ``date_id`` that is
        not the ``yyyymmdd`` of its ``date_actual``) and ``last_keyed`` (newest
        ``date_actual`` of the other rows).

        Built from one small summary per segment, written the first time it is
        needed and reused after, so a load reads one row per symbol and segment
        instead of the key columns of the whole table. A summary counts only once its
        write has finished.
        """
        from pyspark.sql import functions as F

        from stockroom.functions.dates import date_key

        paths = []
        for segment in self.segments(name):
            path = self._summary_path(name, segment)
            if not self.fs.exists(f"{path}/_SUCCESS"):
                rows = self.read_paths(name, [segment])
                odd = ~date_key(F.col("date_actual")).eqNullSafe(F.col("date_id"))
                rows.groupBy("symbol_id").agg(
                    F.max("date_actual").alias("last_date"),
                    F.max("date_id").alias("last_date_id"),
                    F.max(F.when(~odd, F.col("date_actual"))).alias("last_keyed"),
                    F.collect_set(F.when(odd, F.col("date_id"))).alias("odd_keys"),
                ).write.mode("overwrite").parquet(path)
            paths.append(path)
        schema = "symbol_id bigint, last_date date, last_date_id bigint, last_keyed date, odd_keys array<bigint>"
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths).groupBy("symbol_id").agg(
            F.max("last_date").alias("last_date"), F.max("last_date_id").alias("last_date_id"),
            F.max("last_keyed").alias("last_keyed"), F.flatten(F.collect_list("odd_keys")).alias("odd_keys"))

    # -- progress marks ---------------------------------------------------------
    def mark(self, job: str, item: str) -> None:
        """Record that ``job`` finished ``item`` (one small file; no Spark job)."""
        path = f"{self.root}/_progress/{job}/{item}"
        if not self.fs.exists(path):
            self.fs.create_text(path, "")

    def marked(self, job: str) -> set[str]:
        """Items ``job`` has marked done."""
        return set(self.fs.list_names(f"{self.root}/_progress/{job}"))

    # -- reads ----------------------------------------------------------------
    def read(self, name: str) -> DataFrame:
        """The table as of now, with its declared schema; a missing table reads as empty."""
        schema = self.tables.get(name)
        paths = self.segments(name)
        if not paths:
            if schema is None:
                raise KeyError(f"unknown table {name!r}")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*paths)

    def sql(self, query: str, tables: list[str] | None = None) -> DataFrame:
        """Run Spark SQL over warehouse tables, each registered as a temporary view
        under its own name (all known tables when ``tables`` is not given)."""
        for name in tables or [t for t in self.tables if self.exists(t)]:
            self.read(name).createOrReplaceTempView(name)
        return self.spark.sql(query)

    # -- writes ---------------------------------------------------------------
    def _write_segment(self, name: str, df: DataFrame) -> str:
        schema = self.tables.get(name)
        if schema is not None:
            df = conform(df, schema)
        path = f"{self.root}/{name}/seg-{uuid.uuid4().hex}"
        _clustered(df, name).write.mode("errorifexists").parquet(path)
        return path

    def _commit(self, name: str, segments: list[str], op: str) -> int:
        current = self._version(name)
        version = (current[0] + 1) if current else 1
        entry = json.dumps({"version": version, "op": op, "segments": segments})
        self.fs.create_text(f"{self._log_dir(name)}/{version:020d}.json", entry)
        return version

    def _read_segment(self, name: str, path: str) -> DataFrame:
        schema = self.tables.get(name)
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(path)

    def stage_checked(self, name: str, df: DataFrame, registry: DataFrame | None) -> tuple[str, DataFrame]:
        """``stage`` with the table's key and reference checks run inside the write;
        a violation fails the write with ``IntegrityError`` and nothing is committed."""
        from stockroom.operators.checks import IntegrityError, guarded

        try:
            return self.stage(name, guarded(df, name, registry))
        except Exception as ex:
            text = str(ex)
            if f"{name}: repeated or NULL key" in text or f"{name}: unregistered symbol_id" in text:
                raise IntegrityError(text.splitlines()[0][:500]) from None
            raise

    def stage(self, name: str, df: DataFrame) -> tuple[str, DataFrame]:
        """Write rows to a new, uncommitted segment; returns its path and its rows.

        Staging materialises a lazily computed delta exactly once, so it can be
        checked and returned without being recomputed against the updated table.
        """
        path = self._write_segment(name, df)
        return path, self._read_segment(name, path)

    def stage_by(self, name: str, df: DataFrame, column: str) -> str:
        """Write rows to a new, uncommitted folder split by ``column`` (one sub-folder
        ``column=value`` per value, each a segment that can be committed on its own)."""
        rows = conform_with(df, self.tables[name], column)
        path = f"{self.root}/{name}/stage-{uuid.uuid4().hex}"
        _clustered(rows, name).write.mode("errorifexists").partitionBy(column).parquet(path)
        return path

    def commit_append(self, name: str, path: str) -> None:
        """Commit a staged segment as an append."""
        self._commit(name, self.segments(name) + [path], "append")

    def commit_replace(self, name: str, path: str) -> None:
        """Commit a staged segment as the table's whole content."""
        self._commit(name, [path], "replace")

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows by column name; creates a missing table. Returns the rows written,
        read back from the committed segment."""
        before = self.segments(name)
        path = self._write_segment(name, df)
        self._commit(name, before + [path], "append")
        return self._read_segment(name, path)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Replace all rows atomically: write first, then switch. Returns the new content."""
        path = self._write_segment(name, df)
        self._commit(name, [path], "replace")
        return self._read_segment(name, path)

    def compact(self, name: str, files: int | None = None) -> DataFrame:
        """Rewrite a table that has grown many small appended segments as one segment
        (optionally ``files`` files), in one atomic replace; rows are unchanged."""
        df = self.read(name)
        if files:
            df = df.repartition(files, *schemas.KEYS.get(name, []))
        return self.replace(name, df)

    def create_empty(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """Drop any content and create the table empty with its declared schema."""
        if schema is not None:
            self.tables[name] = schema
        return self.replace(name, self.spark.createDataFrame([], self.tables[name]))


def _clustered(df: DataFrame, name: str) -> DataFrame:
    """Sort each written file by the table's key (no shuffle), so Parquet min/max
    statistics let later filters on symbol and date skip row groups."""
    keys = schemas.KEYS.get(name)
    return df.sortWithinPartitions(*keys) if keys else df


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Match columns by name and cast to the declared types; missing columns become NULL.

    Extra columns are refused, so a helper column cannot leak into a stored table.
    """
    from pyspark.sql import functions as F

    names = {f.name for f in schema.fields}
    extra = [c for c in df.columns if c not in names]
    if extra:
        raise ValueError(f"columns not in the declared schema: {extra}")
    present = set(df.columns)
    return df.select(*[
        (F.col(f"`{f.name}`") if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def conform_with(df: DataFrame, schema: T.StructType, extra: str) -> DataFrame:
    """``conform`` plus one extra column kept as it is (a partition column)."""
    from pyspark.sql import functions as F

    body = conform(df.drop(extra), schema)
    return df.select(*[F.col(f"`{c}`") for c in body.columns], extra).select(
        *[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields], extra)
