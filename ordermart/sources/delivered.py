"""Delimited text files delivered to a folder, each loaded once into a Parquet table.

Files of one table may order their columns differently and hold columns that nobody declared.  Values are read as
text and converted here, so a record whose value doesn't fit its declared type is set aside with its original
text instead of being loaded as NULL or rounded.  A file that lacks a declared column is rejected whole.

The table is partitioned by file, and a run replaces the partitions of the files that it loads.  A file enters
the log of loaded files only after its rows are stored; a run that stopped in between is repeated for these files
and leaves no row twice.
"""

from __future__ import annotations

import csv
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.sources.io import _fs, append_rows, read_appended, utc_now
from ordermart.sources.schemas import SourceTable

FILE_LOG = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("quarantined", T.LongType()),
        T.StructField("file_bytes", T.LongType()),
        T.StructField("logged_at", T.TimestampNTZType()),
    ]
)

#: What a value of each type looks like; a conversion would accept more, such as a bare year for a date.
PATTERNS = {
    T.LongType: r"[+-]?\d+",
    T.IntegerType: r"[+-]?\d+",
    T.DateType: r"\d{4}-\d\d-\d\d",
    T.TimestampNTZType: r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?",
}


def _pattern(dtype: T.DataType) -> str:
    if isinstance(dtype, T.DecimalType):
        return rf"[+-]?(\d+(\.\d{{0,{dtype.scale}}}0*)?|\.\d{{1,{dtype.scale}}}0*)"
    return PATTERNS[type(dtype)]


def _converted(text: Column, dtype: T.DataType) -> Column:
    """The value of a declared type, NULL if the text doesn't fit it."""
    if isinstance(dtype, T.StringType):
        return text
    return F.when(text.rlike(f"^{_pattern(dtype)}$"), text.try_cast(dtype))


def _header(spark: SparkSession, path: str) -> list[str]:
    """Column names in the first line of a file; none if it is empty."""
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(p), "UTF-8"))
    try:
        return next(csv.reader([(reader.readLine() or "").removeprefix("\ufeff")]), [])
    finally:
        reader.close()


def _header_fault(header: list[str], table: SourceTable) -> str | None:
    missing = [c.raw for c in table.columns if c.raw not in header]
    repeated = sorted({c for c in header if header.count(c) > 1})
    if missing:
        return f"missing columns: {', '.join(missing)}"
    return f"repeated columns: {', '.join(repeated)}" if repeated else None


def read_delimited(spark: SparkSession, paths: list[str], header: list[str], table: SourceTable) -> DataFrame:
    """The declared columns of files that share a header, with ``file_name``, ``record`` and ``problem``.

    ``problem`` names what is wrong with a record, else it is NULL; ``record`` is its original text.  Quoted values
    keep line breaks, so a file is read by one task.  An empty value is NULL, a quoted empty one is empty text.
    """
    # Fields go by place, since names from outside may clash.  No record has a value for the last field, and so the reader
    # passes on the original text of every record.
    fields = [f"_{k}" for k in range(len(header))]
    schema = ", ".join(f"{f} string" for f in [*fields, "_surplus", "_record"])
    rows = spark.read.schema(schema).csv(
        paths,
        header=True,
        multiLine=True,
        lineSep="\n",
        escape='"',
        nullValue=uuid.uuid4().hex,  # no value reads so, and so none is taken for NULL
        emptyValue="",
        columnNameOfCorruptRecord="_record",
    )
    record = F.coalesce("_record", F.to_csv(F.struct(*fields, "_surplus")))
    commas = F.length(F.regexp_replace(F.regexp_replace(record, r'"[^"]*+"', ""), "[^,]++", ""))
    # Values can only be missing at the end.
    short = F.col(fields[-1]).isNull() & (commas < len(fields) - 1)
    columns, faults = [], [F.when(short, "too few values"), F.when(F.col("_surplus").isNotNull(), "too many values")]
    for c in table.columns:
        text = F.col(f"_{header.index(c.raw)}")
        value = _converted(text, c.dtype)
        columns.append(value.alias(c.raw))
        if not isinstance(c.dtype, T.StringType):
            faults.append(F.when(text.isNotNull() & value.isNull(), f"{c.raw} is not {c.dtype.simpleString()}"))
    problem = F.concat_ws("; ", *faults)
    # Spark gives names as in a URL, but with plus signs as they are.
    name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    return rows.select(*columns, name.alias("file_name"), record.alias("record"), F.nullif(problem, F.lit("")).alias("problem"))


class DeliveredTable:
    """A table below ``root`` that is fed from delivered files."""

    def __init__(self, spark: SparkSession, root: str, table: SourceTable):
        self.spark, self.table, self.root = spark, table, root.rstrip("/")

    def _stored(self) -> DataFrame:
        schema = T.StructType([*self.table.schema, *(T.StructField(n, T.StringType()) for n in ("record", "problem")), T.StructField("quarantined", T.BooleanType()), T.StructField("file_name", T.StringType())])
        fs, path = _fs(self.spark, f"{self.root}/rows")
        return self.spark.read.schema(schema).parquet(f"{self.root}/rows") if fs.exists(path) else self.spark.createDataFrame([], schema)

    def rows(self) -> DataFrame:
        """All good records."""
        return self._stored().where("not quarantined").select(*[c.raw for c in self.table.columns])

    def quarantine(self) -> DataFrame:
        """(file_name, record, problem) of the records that were set aside."""
        return self._stored().where("quarantined").select("file_name", "record", "problem")

    def files(self) -> DataFrame:
        """The log: one row for each file that was loaded or rejected."""
        return read_appended(self.spark, f"{self.root}/files", FILE_LOG)

    def load(self, folder: str) -> DataFrame:
        """Load the files in ``folder`` that are not in the log yet; returns the good records of all runs.

        Files are known by name.  One that comes again with another length is rejected, as its rows may be there.
        """
        fs, path = _fs(self.spark, folder)
        found = {s.getPath().getName(): (s.getPath().toString(), s.getLen()) for s in fs.listStatus(path) if s.isFile() and s.getPath().getName()[0] not in "._"}
        known: dict[str, set[int]] = {}
        for row in self.files().where(F.col("file_name").isin(list(found))).collect():
            known.setdefault(row.file_name, set()).add(row.file_bytes)
        rejected, groups = {}, {}
        for name, (file, size) in found.items():
            if size in known.get(name, ()):
                continue
            header = _header(self.spark, file)
            fault = "was delivered before with other contents" if name in known else _header_fault(header, self.table)
            if fault:
                rejected[name] = fault
            else:
                groups.setdefault(tuple(header), []).append(file)
        now = utc_now()
        log = [(name, "rejected", reason, 0, 0, found[name][1], now) for name, reason in rejected.items()]
        if groups:
            read = [read_delimited(self.spark, files, list(header), self.table) for header, files in groups.items()]
            rows = reduce(DataFrame.unionAll, read)
            bad = F.col("problem").isNotNull()
            rows = rows.withColumn("quarantined", bad).withColumn("record", F.when(bad, F.col("record")))
            rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("quarantined", "file_name").parquet(f"{self.root}/rows")
            names = [name for name, (file, _) in found.items() if any(file in files for files in groups.values())]
            stored = self._stored().where(F.col("file_name").isin(names)).groupBy("file_name")
            counts = {row[0]: row[1:] for row in stored.agg(F.count_if(~F.col("quarantined")), F.count_if("quarantined")).collect()}
            log += [(name, "loaded", None, *counts.get(name, (0, 0)), found[name][1], now) for name in names]
        if log:
            append_rows(self.spark, f"{self.root}/files", log, FILE_LOG)
        return self.rows()
