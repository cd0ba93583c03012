"""Source scans, named views and atomically replaced tables.

Sources are Parquet tables under one location, ``{location}/{name}.parquet``.
A scan validates the file schema against the declaration in
:mod:`ordermart.sources.schemas` and selects only the declared columns, so
Catalyst prunes everything else at the Parquet reader.

Tables are directories of immutable versions: every write lands in a new
version directory and becomes visible only when the next file of a small
commit log names it.  Readers therefore see the old or the new table, never a
mix, and a table can be rebuilt from itself (reading version n while writing
n + 1), which a plain ``mode("overwrite")`` on the same path cannot do.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordermart.sources.schemas import SOURCES, SourceTable


class SourceContractError(ValueError):
    """A declared source column is missing or has another type."""


class ConcurrentCommitError(RuntimeError):
    """Another writer committed a table version after this writer read its base version."""


def source_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def schema_problems(df: DataFrame, table: SourceTable) -> list[str]:
    fields = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for col in table.columns:
        if col.raw not in fields:
            problems.append(f"{table.name}.{col.raw}: missing")
        elif fields[col.raw] != col.dtype:
            problems.append(
                f"{table.name}.{col.raw}: {fields[col.raw].simpleString()} "
                f"instead of {col.dtype.simpleString()}"
            )
    return problems


_SCANS: dict[tuple, DataFrame] = {}


def _version_of(spark: SparkSession, path: str) -> tuple:
    """Modification time and length of a file or folder of files, to key cached scans."""
    fs, p = _fs(spark, path)
    status = fs.getFileStatus(p)
    if status.isDirectory():
        summary = fs.getContentSummary(p)
        return (status.getModificationTime(), summary.getLength(), summary.getFileCount())
    return (status.getModificationTime(), status.getLen(), 1)


def read_raw(spark: SparkSession, location: str, name: str) -> DataFrame:
    """The raw table as stored, without any check.

    Resolving a Parquet scan lists files and reads a footer on the driver;
    the resolved DataFrame is reused while the files stay the same.
    """
    path = source_path(location, name)
    key = (spark.sparkContext.applicationId, path, _version_of(spark, path))
    if key not in _SCANS:
        _SCANS[key] = spark.read.parquet(path)
    return _SCANS[key]


def read_source(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Scan a declared source, failing before any output if it breaks its declaration.

    Only the schema in the Parquet footer is consulted for the check; the rows
    are read lazily by whatever consumes the result.
    """
    table = SOURCES[name]
    df = read_raw(spark, location, name)
    problems = schema_problems(df, table)
    if problems:
        raise SourceContractError("; ".join(problems))
    return df.select(*[c.raw for c in table.columns])


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a model under a name without storing it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def store_rows(df: DataFrame, root: str) -> DataFrame:
    """Write ``df`` to a new folder below ``root`` and return it read back, for steps that go over its rows many times."""
    path = f"{root}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def append_rows(spark: SparkSession, path: str, rows: list[tuple], schema: StructType) -> None:
    """Append a few rows, such as log entries, to the Parquet folder ``path`` as one file."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


def read_appended(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """What :func:`append_rows` has written to ``path`` so far; no rows if nothing was."""
    if any(not name.startswith(("_", ".")) for name in _list_names(spark, path)):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


# --------------------------------------------------------------------------
# Versioned tables on any Hadoop-compatible file system.


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def _create_new(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file that must not exist yet.

    The text is written under another name and renamed without overwrite, so the file is never seen empty
    or half written.
    """
    jvm = spark.sparkContext._jvm
    fs, target = _fs(spark, path)
    written = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(written, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    no_overwrite = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    files.rename(fs.makeQualified(written), fs.makeQualified(target), no_overwrite)


def _list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]


_MADE: set[str] = set()  # version folders written by this process


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has made itself in the same run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


class VersionedTable:
    """A table stored as immutable Parquet versions under ``root``.

    ``_commits/`` is an append-only log of small JSON files numbered in
    order; the highest one names the live version directory and any metadata
    committed with it (a cutoff, the last applied batch, a streaming batch
    id).  Data is written first and the commit file created last, without
    overwrite, so a crash in between leaves the previous version live and two
    concurrent writers cannot both commit the same sequence number.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def _log(self) -> str:
        return f"{self.root}/_commits"

    def _sequence(self) -> list[int]:
        """Numbers of all commits, newest first."""
        names = _list_names(self.spark, self._log)
        return sorted((int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit()), reverse=True)

    def _last_seq(self) -> int:
        return max(self._sequence(), default=0)

    def state(self) -> dict | None:
        """The newest readable commit; an empty or broken one never took effect."""
        for seq in self._sequence():
            try:
                return json.loads(_read_text(self.spark, f"{self._log}/{seq:020d}.json") or "")
            except json.JSONDecodeError:
                continue
        return None

    def _publish(self, record: dict, base: int | None = None) -> None:
        """Create commit ``base + 1``; fails if another writer committed after ``base`` was read."""
        base = self._last_seq() if base is None else base
        try:
            _create_new(self.spark, f"{self._log}/{base + 1:020d}.json", json.dumps(record))
        except Exception as exc:
            raise ConcurrentCommitError(f"{self.root} changed since version {base} was read") from exc

    def exists(self) -> bool:
        return self.state() is not None

    def meta(self) -> dict:
        state = self.state()
        return dict(state["meta"]) if state else {}

    def read(self) -> DataFrame:
        state = self.state()
        if state is None:
            raise FileNotFoundError(f"no committed table at {self.root}")
        return self.spark.read.parquet(f"{self.root}/{state['version']}")

    def commit(self, df: DataFrame, meta: dict | None = None) -> DataFrame:
        """Write ``df`` as a new version and make it the live one."""
        base = self._last_seq()
        version = f"v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
        _MADE.add(f"{self.root}/{version}")
        df.write.mode("errorifexists").parquet(f"{self.root}/{version}")
        self._publish({"version": version, "meta": meta or {}}, base)
        return self.read()

    def commit_many(self, frames: dict[str, DataFrame], meta: dict | None = None) -> dict[str, DataFrame]:
        """Write several tables as one version; they become visible together."""
        staged = self.stage()
        for name, df in frames.items():
            staged.write(name, df)
        return staged.publish(meta)

    def drop_older_versions(self) -> list[str]:
        """Remove the versions before the live one that this process wrote; returns the folders of all others.

        A folder that an earlier run left is never removed here: whoever owns the storage deletes what is returned.
        """
        live, left = (self.state() or {}).get("version"), []
        for name in _list_names(self.spark, self.root):
            path = f"{self.root}/{name}"
            if name in ("_commits", live):
                continue
            if path in _MADE:
                remove_folder(self.spark, path)
                _MADE.discard(path)
            else:
                left.append(path)
        return left

    def stage(self) -> StagedVersion:
        """Start a version whose tables are written one by one and published together."""
        return StagedVersion(self)

    def read_part(self, name: str) -> DataFrame:
        """One table of a version written by :meth:`commit_many`."""
        state = self.state()
        if state is None:
            raise FileNotFoundError(f"no committed table at {self.root}")
        return self.spark.read.parquet(f"{self.root}/{state['version']}/{name}")


class StagedVersion:
    """Tables of one unpublished version.

    ``write`` stores a table and returns it read back, so a table built from
    an earlier one starts from stored files instead of recomputing its plan;
    ``publish`` makes them all visible at once.
    """

    def __init__(self, table: VersionedTable):
        self.table = table
        self.base = table._last_seq()
        self.version = f"v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
        self.names: list[str] = []

    def write(self, name: str, df: DataFrame) -> DataFrame:
        path = f"{self.table.root}/{self.version}/{name}"
        _MADE.add(f"{self.table.root}/{self.version}")
        df.write.mode("errorifexists").parquet(path)
        self.names.append(name)
        return self.table.spark.read.parquet(path)

    def publish(self, meta: dict | None = None) -> dict[str, DataFrame]:
        self.table._publish({"version": self.version, "meta": meta or {}, "tables": sorted(self.names)}, self.base)
        return {name: self.table.read_part(name) for name in self.names}


def publish_table(df: DataFrame, root: str, name: str, meta: dict | None = None) -> DataFrame:
    """Replace the mart ``name`` under ``root`` in full and return it as read back."""
    return VersionedTable(df.sparkSession, f"{root.rstrip('/')}/{name}").commit(df, meta)


def work_root(spark: SparkSession, workdir: str | None = None) -> str:
    """Where jobs keep state: the argument, else the cluster's checkpoint folder.

    ``spark.checkpoint.dir`` names a shared folder every node can reach; a
    folder set with ``SparkContext.setCheckpointDir`` is used when that
    setting is absent.
    """
    if workdir:
        return workdir.rstrip("/")
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("no workdir given and no checkpoint folder is set on the session")
    return root.rstrip("/")
