"""Remove lines that many documents share."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.llm.seen import seen_filters
from ordermart.llm.words import SPACES, text_bytes


def _key(line: bytes, min_chars: int) -> bytes | None:
    """The line without outer white space, A-Z in lower case; None if it is too short to count."""
    line = line.strip(SPACES)
    if len(line) < min_chars or len(line) < 4 * min_chars and len(line.decode("utf-8", "replace")) < min_chars:
        return None
    return line.lower()


def _digest(key: bytes) -> bytes:
    return hashlib.blake2b(key, digest_size=16).digest()


def dedup_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_chars: int = 40,
    min_docs: int = 5,
    log2_slots: int = 27,
) -> DataFrame:
    """Drop lines found in at least ``min_docs`` documents, except in the document with the largest id.

    Lines are compared without outer white space and with A-Z in lower case; those under ``min_chars`` code
    points always stay.  Two Bloom filters, of line hashes seen once and seen twice, pick the lines that may
    repeat.  Only their digests are shuffled, to count documents exactly and to choose the one that keeps
    its lines.  The filter has ``2 ** log2_slots`` bits; when fuller, more digests are shuffled.

    Returns the columns of ``docs`` with the text rewritten, and ``n_lines`` (before) and ``n_dropped``
    (columns of these names are replaced).  A null text stays null and has one line.  Rows without an id
    stay as they are and count for no line; rows that share an id are one document.
    """
    spark = docs.sparkSession
    docs = docs.drop("n_lines", "n_dropped")
    id_type = docs.schema[id_col].dataType

    def line_hashes(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for text in text_bytes(batch.column(0)).to_pylist():
            keys = {k for line in text.split(b"\n") if (k := _key(line, min_chars)) is not None}
            if keys:
                yield np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))

    known = docs.where(F.col(id_col).isNotNull())
    twice = spark.sparkContext.broadcast(seen_filters(known.select(text_col), line_hashes, (2,), log2_slots, 3))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for row, text in enumerate(text_bytes(batch.column(1)).to_pylist()):
                keys = list({k for line in text.split(b"\n") if (k := _key(line, min_chars)) is not None})
                if keys:
                    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))
                    for k in np.flatnonzero(twice.value.passes(hashes)).tolist():
                        rows.append(row)
                        found.append(_digest(keys[k]))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), pa.array(found, pa.binary())], ["id", "line"])

    schema = T.StructType([T.StructField("id", id_type), T.StructField("line", T.BinaryType())])
    found = known.select(id_col, text_col).mapInArrow(suspects, schema).distinct()
    repeated = found.groupBy("line").agg(F.count("*").alias("n"), F.max("id").alias("keeper")).where(F.col("n") >= min_docs)
    drops = (
        found.join(repeated.drop("n"), "line")
        .where("id <> keeper")
        .groupBy(F.col("id").alias("_line_id"))
        .agg(F.collect_set("line").alias("_line_drops"))
    )

    edited = T.StructType([T.StructField("text", T.StringType()), T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())])

    @F.arrow_udf(returnType=edited)
    def without(texts: pa.Array, drops: pa.Array) -> pa.Array:
        out, lines, dropped = [], [], []
        for text, drop in zip(text_bytes(texts).to_pylist(), drops.to_pylist(), strict=True):
            own = text.split(b"\n")
            lines.append(len(own))
            if drop:
                drop = set(drop)
                own = [line for line in own if (k := _key(line, min_chars)) is None or _digest(k) not in drop]
                text = b"\n".join(own)
            out.append(text)
            dropped.append(lines[-1] - len(own))
        out = pa.array(out, pa.binary()).cast(pa.string())
        return pa.StructArray.from_arrays([out, pa.array(lines, pa.int64()), pa.array(dropped, pa.int64())], ["text", "n_lines", "n_dropped"])

    joined = docs.join(drops, F.col(id_col) == F.col("_line_id"), "left")
    joined = joined.withColumn("_line_edit", without(text_col, "_line_drops"))
    return joined.select(
        *[F.when(F.col(c).isNotNull(), F.col("_line_edit.text")).alias(c) if c == text_col else F.col(c) for c in docs.columns],
        "_line_edit.n_lines",
        "_line_edit.n_dropped",
    )


def line_dedup_report(spark: SparkSession, location: str) -> DataFrame:
    """What line removal leaves of each document: line counts and a digest of the kept text."""
    docs = spark.read.parquet(f"{location}/documents.parquet").select("doc_id", "text")
    return dedup_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    )
