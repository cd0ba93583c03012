"""Remove word passages that occur more than once in a corpus."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.llm.seen import seen_filters
from ordermart.llm.shared import stored
from ordermart.llm.words import Words, chunks, combine

#: Words of a minimiser.
_SEED = 8
#: Windows that travel in one string at most, for texts that repeat themselves.
_MOST_WINDOWS = 256
_REMEMBERED = 500_000


def _sampled(hashes: np.ndarray) -> np.ndarray:
    return hashes & np.uint64(3) == 0


def _window_min(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of each ``size`` consecutive values."""
    width = 1
    while 2 * width <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[: len(values) - (size - width)], values[size - width :])


def _own_windows(words: Words, size: int) -> np.ndarray:
    """Which places of a text block begin ``size`` words of one text."""
    whole = np.zeros(max(0, len(words.start) - size + 1), bool)
    for lo, hi in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        whole[lo : max(lo, hi - size + 1)] = True
    return whole


def repeated_windows(strings: list[tuple[bytes, int]], size: int) -> list[np.ndarray]:
    """For each (packed words, copies), which of its windows occur more than once among all of them."""
    windows = []
    for packed, _ in strings:
        ends = np.append(np.flatnonzero(np.frombuffer(packed, np.uint8) == 32), len(packed)).tolist()
        starts = [0, *(e + 1 for e in ends)]
        windows.append([packed[starts[k] : ends[k + size - 1]] for k in range(len(ends) - size + 1)])
    again = {a for a, b in pairwise(sorted(w for own in windows for w in own)) if a == b}
    return [np.array([copies > 1 or w in again for w in own]) for own, (_, copies) in zip(windows, strings, strict=True)]


def dedup_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 35, log2_slots: int = 28) -> DataFrame:
    """Cut every word covered by a window of ``window`` words that also starts anywhere else, in any document.

    The smallest hash of any 8 consecutive words is a window's minimiser.  Consecutive windows with the same
    one travel as one string to the bucket of that minimiser, where all equal windows meet and sorting counts
    them.  A window holding a run of 8 words that a Bloom filter knows to be unique cannot repeat and stays at
    home.  A task sends the same string twice at most; its other occurrences follow as digests, so a passage
    in very many documents puts no load on its bucket.  The filter has ``2 ** log2_slots`` bits; when
    fuller, more windows travel.

    Returns the columns of ``docs`` with the text cut, what lies between the kept words unchanged, and
    ``n_words`` (before) and ``n_removed`` (columns of these names are replaced).  Null texts stay null.
    """
    spark = docs.sparkSession
    docs = docs.drop("n_words", "n_removed")
    seeds = window - _SEED + 1
    if seeds < 1:
        raise ValueError(f"window must have at least {_SEED} words")
    text_hash = F.xxhash64(text_col)

    def sampled_seeds(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, _, data, offsets in chunks(batch.column(0)):
            words = Words(data, offsets)
            hashes = combine(words.hashes(), _SEED)[_own_windows(words, _SEED)]
            yield hashes[_sampled(hashes)]

    twice = spark.sparkContext.broadcast(seen_filters(docs.select(text_col), sampled_seeds, (2,), log2_slots, 2))
    schema = T.StructType(
        [T.StructField("seed", T.LongType()), T.StructField("piece", T.BinaryType()), T.StructField("packed", T.BinaryType()), T.StructField("id", docs.schema[id_col].dataType), T.StructField("text_hash", T.LongType()), T.StructField("start", T.IntegerType())]
    )

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: dict[bytes, bool] = {}
        for batch in batches:
            for row, _, data, offsets in chunks(batch.column(2)):
                words = Words(data, offsets)
                whole = _own_windows(words, window)
                if not whole.any():
                    continue
                hashes = combine(words.hashes(), _SEED)
                unique = _sampled(hashes)
                unique[unique] = ~twice.value.passes(hashes[unique])
                before = np.concatenate(([0], np.cumsum(unique)))
                suspect = np.flatnonzero(whole & (before[seeds:] == before[:-seeds]))
                if not len(suspect):
                    continue
                seed = _window_min(hashes, seeds)[suspect]
                owner = np.searchsorted(words.first, suspect, "right") - 1
                new = np.concatenate(([True], (np.diff(suspect) > 1) | (seed[1:] != seed[:-1]) | (np.diff(owner) > 0)))
                run = np.flatnonzero(new)
                new |= (np.arange(len(suspect)) - run[np.cumsum(new) - 1]) % _MOST_WINDOWS == 0
                run = np.flatnonzero(new)
                first, last = suspect[run], suspect[np.append(run[1:], len(suspect)) - 1]
                raw = data.tobytes()
                digests, packed = [], []
                for lo, hi in zip(words.start[first].tolist(), words.end[last + window - 1].tolist(), strict=True):
                    string = b" ".join(raw[lo:hi].split())
                    digest = hashlib.blake2b(string, digest_size=16).digest()
                    digests.append(digest)
                    known = sent.get(digest)
                    packed.append(None if known else string)
                    sent[digest] = known is not None
                if len(sent) > _REMEMBERED:
                    sent.clear()
                own = pa.array(owner[run] + row)
                start = pa.array((first - words.first[owner[run]]).astype(np.int32))
                yield pa.RecordBatch.from_arrays([pa.array(seed[run].view(np.int64)), pa.array(digests, pa.binary()), pa.array(packed, pa.binary()), batch.column(0).take(own), batch.column(1).take(own), start], schema.names)

    found = stored(docs.select(id_col, text_hash, text_col).mapInArrow(pieces, schema), "pieces")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result() -> pa.RecordBatch:
            flags = repeated_windows(list(map(tuple, own.values())), window)
            rows = [(piece, np.packbits(flag, bitorder="little").tobytes()) for piece, flag in zip(own, flags, strict=True) if flag.any()]
            return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.binary())], ["piece", "repeated"])

        seed, own = None, {}
        for batch in batches:
            for s, piece, packed in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if s != seed:
                    if own:
                        yield result()
                    seed, own = s, {}
                own.setdefault(piece, [packed, 0])[1] += 1
        if own:
            yield result()

    strings = found.where("packed is not null").select("seed", "piece", "packed")
    repeated = strings.repartition("seed").sortWithinPartitions("seed").mapInArrow(counted, "piece binary, repeated binary")
    cuts = found.select("piece", "id", "text_hash", "start").join(repeated, "piece").groupBy(F.col("id").alias("_cut_id"), F.col("text_hash").alias("_cut_hash")).agg(F.collect_list(F.struct("start", "repeated")).alias("_cuts"))

    shape = T.StructType().add("text", "string").add("n_words", "long").add("n_removed", "long")

    @F.arrow_udf(returnType=shape)
    def cut(texts: pa.Array, cuts: pa.Array) -> pa.Array:
        cuts, out, n_words, n_removed = cuts.to_pylist(), [], [], []
        for row, _, data, offsets in chunks(texts):
            words, raw = Words(data, offsets), data.tobytes()
            for k, (lo, hi) in enumerate(pairwise(words.first.tolist())):
                text, removed = raw[offsets[k] : offsets[k + 1]], 0
                if cuts[row + k]:
                    change = np.zeros(hi - lo + 1, np.int64)
                    for one in cuts[row + k]:
                        at = one["start"] + np.flatnonzero(np.unpackbits(np.frombuffer(one["repeated"], np.uint8), bitorder="little"))
                        np.add.at(change, at, 1)
                        np.add.at(change, at + window, -1)
                    gone = np.cumsum(change[:-1]) > 0
                    removed = int(np.count_nonzero(gone))
                    edge = np.flatnonzero(np.diff(np.concatenate(([False], gone, [False])).astype(np.int8)))
                    places = np.append(words.start[lo:hi], offsets[k + 1])[edge].tolist()
                    keep = [int(offsets[k]), *places, int(offsets[k + 1])]
                    text = b"".join(raw[a:b] for a, b in zip(keep[::2], keep[1::2], strict=True))
                out.append(text)
                n_words.append(hi - lo)
                n_removed.append(removed)
        return pa.StructArray.from_arrays([pa.array(out, pa.binary()).cast(pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())], shape.names)

    joined = docs.join(cuts, F.col(id_col).eqNullSafe(F.col("_cut_id")) & text_hash.eqNullSafe(F.col("_cut_hash")), "left")
    joined = joined.withColumn("_cut", cut(text_col, "_cuts"))
    return joined.select(*[F.when(F.col(c).isNotNull(), F.col("_cut.text")).alias(c) if c == text_col else F.col(c) for c in docs.columns], "_cut.n_words", "_cut.n_removed")


def passage_dedup_report(spark: SparkSession, location: str) -> DataFrame:
    """What passage removal leaves of each document: word counts and a digest of the kept words."""
    docs = spark.read.parquet(f"{location}/documents.parquet").select("doc_id", "text")
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return dedup_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
