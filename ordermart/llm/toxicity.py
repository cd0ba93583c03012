"""Toxic passages and document scores from token log-odds.

Documents labelled toxic or clean give every token a log-odds ratio.  A linear scan then finds all maximal
stretches of tokens whose ratios sum highest, and extreme-value statistics of the stretches that clean texts
hold by chance tell which ones mean something in a text of that length.
"""

from __future__ import annotations

import dataclasses
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.llm.shared import stored
from ordermart.llm.words import Words, chunks, mix

#: A word is known by its first bytes and as a whole; each of these levels is the prior of the next.
PREFIXES = (4, 5, 6)
LEVELS = len(PREFIXES) + 1
SLOTS = 1 << 20
BLOCK = 1 << 16
#: Documents that the prior of each level counts for.
PRIOR_DOCS = 4.0
#: Taken from the log-odds of every token, so that a stretch of ordinary words costs more than it earns.
DRIFT = 1.0
#: Surprise of the passages that long clean texts often hold.
EXPECTED = 2.0

#: ``fresh`` is what words earn where they first occur in the text.
_PASSAGE = T.StructType().add("start", "integer").add("end", "integer").add("score", "double").add("fresh", "double")
SCANNED = T.StructType().add("n_tokens", "long").add("passages", T.ArrayType(_PASSAGE))


def _token_slots(words: Words) -> np.ndarray:
    """The slot of each word in the table of each level; A-Z count as a-z."""
    length = words.end - words.start
    code, slots = np.zeros(len(length), np.uint64), np.empty((LEVELS, len(length)), np.int64)
    for k in range(max(PREFIXES)):
        byte = words.data[np.minimum(words.start + k, max(len(words.data) - 1, 0))].astype(np.uint64)
        byte[(byte >= 65) & (byte <= 90)] += np.uint64(32)
        code |= np.where(k < length, byte, np.uint64(0)) << np.uint64(8 * k)
        if k + 1 in PREFIXES:
            slots[PREFIXES.index(k + 1)] = mix(code) % np.uint64(SLOTS)
    slots[-1] = words.hashes(lower=True) % np.uint64(SLOTS)
    return slots


@dataclasses.dataclass(frozen=True)
class ToxicityModel:
    """``counts[level, label, slot]``: labelled documents that hold a token; the rest calibrates passages and scores.

    Clean texts hold ``rate * exp(-decay * s)`` passages of score s or more for each token, by chance.
    """

    counts: np.ndarray
    docs: tuple[int, int]
    rate: float = 0.0
    decay: float = 1.0
    intercept: float = 0.0
    slope: float = 0.0

    def log_odds(self, slots: np.ndarray, own_label: np.ndarray | None = None) -> np.ndarray:
        """How much likelier each token is in toxic documents, as a natural logarithm.

        Two-way Dirichlet priors: each level is drawn towards the share that the level before found.
        ``own_label`` (-1: none) leaves out the one document that a token comes from.
        """
        clean, toxic = self.docs
        base = (toxic + 1) / (clean + toxic + 2)
        share = np.full(slots.shape[1], base)
        for level, at in enumerate(slots):
            n = [self.counts[level, label, at].astype(float) for label in (0, 1)]
            if own_label is not None:
                n = [np.maximum(n[label] - (own_label == label), 0) for label in (0, 1)]
            share = (n[1] + PRIOR_DOCS * share) / (n[0] + n[1] + PRIOR_DOCS)
        return np.log(share / (1 - share)) - math.log(base / (1 - base))


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first, end, sum) of ``scores``, in linear time.

    No segment can grow or shrink without losing; they don't overlap, and each has a positive sum.  Runs of
    scores above zero are taken as one step, so the loop only sees these.
    """
    above = np.concatenate(([False], scores > 0, [False]))
    edges = np.flatnonzero(above[1:] != above[:-1])
    sums = np.concatenate(([0.0], np.cumsum(scores)))
    found: list[list] = []  # first, end, sum before, sum after, nearest earlier one with a lower sum before
    for first, end in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
        low, high = float(sums[first]), float(sums[end])
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= low:
                k = found[k][4]
            if k < 0 or found[k][3] >= high:
                break
            first, low = found[k][0], found[k][2]
            del found[k:]
        found.append([first, end, low, high, k])
    return [(first, end, high - low) for first, end, low, high, _ in found]


def _scanner(spark: SparkSession, model: ToxicityModel):
    """A column function (text, label of the text or null) -> its tokens and passages."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf(returnType=SCANNED)
    def scan(texts: pa.Array, labels: pa.Array) -> pa.Array:
        own = np.array(labels.fill_null(-1).to_numpy(zero_copy_only=False), np.int64)
        tokens, passages = [], []
        for row, _, data, offsets in chunks(texts):
            words = Words(data, offsets, alphanumeric=True)
            slots = _token_slots(words)
            label = np.repeat(own[row : row + len(words)], np.diff(words.first))
            scores = shared.value.log_odds(slots, label if (label >= 0).any() else None) - DRIFT
            doc = np.repeat(np.arange(len(words)), np.diff(words.first)) * SLOTS
            # A word said over and over in a row says no more than once.
            again = np.diff(doc + slots[-1], prepend=-1) == 0
            scores[again] = np.minimum(scores[again], -DRIFT)
            fresh = np.zeros(len(scores) + 1)
            first = np.unique(doc + slots[-1], return_index=True)[1]
            fresh[first + 1] = np.maximum(scores[first], 0)
            fresh = np.cumsum(fresh)
            chars = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
            for k, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True)):
                at = chars[offsets[k]]
                found = maximal_segments(scores[a:b])
                tokens.append(b - a)
                passages.append([{"start": int(chars[words.start[a + i]] - at), "end": int(chars[words.end[a + j - 1]] - at), "score": s, "fresh": float(fresh[a + j] - fresh[a + i])} for i, j, s in found])
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64()), ("fresh", pa.float64())]))
        return pa.StructArray.from_arrays([pa.array(tokens, pa.int64()), pa.array(passages, kind)], SCANNED.names)

    return scan


def _surprise(score: Column, tokens: Column, rate: Column, decay: Column) -> Column:
    """-ln of the number of passages with such a score expected by chance in a clean text of that length."""
    return decay * score - F.log(rate * tokens)


def _evidence(scanned: Column, rate: Column, decay: Column) -> Column:
    """What the passages surprise beyond ``EXPECTED``, summed; repeated words count once."""
    each = F.transform(scanned.passages, lambda p: F.greatest(_surprise(F.least(p.score, p.fresh), scanned.n_tokens, rate, decay) - EXPECTED, F.lit(0.0)))
    return F.aggregate(each, F.lit(0.0), lambda total, x: total + x)


def label_sample(labels: DataFrame, id_col: str = "doc_id", label_col: str = "toxic", most: int = 200_000) -> DataFrame:
    """(id, label) of about ``most`` rows for each label at most, chosen by a hash of the id; small enough to broadcast.

    Rows without an id or with a label other than 0 and 1 are left out; of repeated ids, the highest label counts.
    """
    labels = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1)).groupBy(id_col).agg(F.max(label_col).cast("int").alias(label_col))
    counts = {row[0]: row[1] for row in labels.groupBy(label_col).count().collect()}
    share = [min(1.0, most / max(counts.get(label, 0), 1)) for label in (0, 1)]
    hashed = F.pmod(F.xxhash64(id_col), F.lit(1 << 20))
    return labels.where(hashed < F.when(F.col(label_col) == 1, share[1]).otherwise(share[0]) * (1 << 20))


def _token_counts(labelled: DataFrame) -> tuple[np.ndarray, tuple[int, int]]:
    """Documents of each label that hold each token.  Tasks send blocks of the table, each summed by one task."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, docs = np.zeros((LEVELS, 2, SLOTS), np.int32), [0, 0]
        for batch in batches:
            labels = np.array(batch.column(1).to_numpy(zero_copy_only=False), np.int64)
            for row, _, data, offsets in chunks(batch.column(0)):
                words = Words(data, offsets, alphanumeric=True)
                own = labels[row : row + len(words)]
                doc = np.repeat(np.arange(len(words)), np.diff(words.first))
                for level, slots in enumerate(_token_slots(words)):
                    doc_of, slot = np.divmod(np.unique(doc * SLOTS + slots), SLOTS)
                    for label in (0, 1):
                        counts[level, label] += np.bincount(slot[own[doc_of] == label], minlength=SLOTS).astype(np.int32)
                docs = [docs[label] + int((own == label).sum()) for label in (0, 1)]
        blocks = counts.reshape(-1, BLOCK)
        used = np.flatnonzero(blocks.any(1))
        packed = [zlib.compress(blocks[k].tobytes(), 1) for k in used]
        yield pa.RecordBatch.from_arrays([pa.array([*used, -1], pa.int32()), pa.array([*packed, np.array(docs, np.int32).tobytes()])], ["block", "counts"])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, total = None, None
        for batch in batches:
            for b, part in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                part = np.frombuffer(part if b < 0 else zlib.decompress(part), np.int32)
                if b != block:
                    if block is not None:
                        yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([total.tobytes()])], ["block", "counts"])
                    block, total = b, np.zeros_like(part)
                total = total + part
        if block is not None:
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([total.tobytes()])], ["block", "counts"])

    schema = "block int, counts binary"
    rows = labelled.mapInArrow(counted, schema).repartition("block").sortWithinPartitions("block").mapInArrow(summed, schema)
    blocks, docs = np.zeros((LEVELS * 2 * SLOTS // BLOCK, BLOCK), np.int32), (0, 0)
    for row in rows.toLocalIterator():
        values = np.frombuffer(row.counts, np.int32)
        if row.block < 0:
            docs = (int(values[0]), int(values[1]))
        else:
            blocks[row.block] = values
    return blocks.reshape(LEVELS, 2, SLOTS), docs


def _logistic(bins: list[tuple[float, int, int]]) -> tuple[float, float]:
    """Intercept and slope of the chance of label 1 by evidence, from (evidence, label, documents)."""
    x, y, n = (np.array(c, float) for c in zip(*bins, strict=True))
    # Both labels weigh the same, so that 0.5 parts them wherever a rare label lies.
    for label in (0, 1):
        n[y == label] /= max(n[y == label].sum(), 1)
    design, beta, ridge = np.stack([np.ones_like(x), x], 1), np.zeros(2), np.diag([1e-4, 1e-4])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        step = np.linalg.solve(design.T @ (design * (n * p * (1 - p))[:, None]) + ridge, design.T @ (n * (y - p)) - ridge @ beta)
        beta += np.clip(step, -2, 2)
    return float(beta[0]), float(beta[1])


def learn_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Token log-odds and their calibration from texts labelled 1 (toxic) or 0 (clean).

    Meant for a bounded number of labelled rows, such as those of :func:`label_sample`.  For the calibration each
    text is scored without its own counts.  Rows without a text or with another label are ignored; without any
    row of one of the labels, every text will score 0.
    """
    labelled = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label")).where("text is not null and label in (0, 1)")
    counts, docs = _token_counts(labelled)
    model = ToxicityModel(counts, docs)
    if not all(docs):
        return model
    scan = _scanner(labelled.sparkSession, model)
    scanned = stored(labelled.select("label", scan("text", "label").alias("scanned")), "labelled-passages")
    score = F.aggregate("scanned.passages", F.lit(0.0), lambda total, p: total + p.score)
    # Passages over zero that clean texts hold: their number and mean score fix the exponential tail.
    clean = scanned.where("label = 0").agg(F.sum(F.size("scanned.passages")), F.sum(score), F.sum("scanned.n_tokens")).first()
    passages = clean[0] + 1
    rate, decay = passages / max(clean[2], 1), passages / (clean[1] + 1.0)
    evidence = F.round(F.least(_evidence(F.col("scanned"), F.lit(rate), F.lit(decay)), F.lit(50.0)), 1)
    bins = scanned.groupBy(evidence.alias("x"), "label").count().collect()
    intercept, slope = _logistic([tuple(row) for row in bins])
    return dataclasses.replace(model, rate=rate, decay=decay, intercept=intercept, slope=slope)


def with_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", significance: float = 0.01) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``toxic_passages`` to ``docs``, replacing columns of these names.

    ``toxic_passages`` holds (start, end, score, fresh) of each passage of which clean texts of the same length bring
    fewer than ``significance`` by chance; places count characters, the end excluded.  Null and empty texts have
    no passages and the score of a text without evidence.
    """
    own = docs.drop("toxicity", "toxic_passages")
    if not all(model.docs):
        return own.withColumn("toxicity", F.lit(0.0)).withColumn("toxic_passages", F.array().cast(T.ArrayType(_PASSAGE)))
    scan = _scanner(docs.sparkSession, model)
    rate, decay = F.lit(model.rate), F.lit(model.decay)
    evidence = F.least(_evidence(F.col("_scanned"), rate, decay), F.lit(50.0))
    score = 1 / (1 + F.exp(-(F.lit(model.intercept) + F.lit(model.slope) * evidence)))
    passages = F.filter("_scanned.passages", lambda p: _surprise(p.score, F.col("_scanned.n_tokens"), rate, decay) > -math.log(significance))
    scanned = own.withColumn("_scanned", scan(F.col(text_col), F.lit(None).cast("int")))
    return scanned.withColumn("toxicity", score).withColumn("toxic_passages", passages).drop("_scanned")


def toxicity_report(spark: SparkSession, location: str) -> DataFrame:
    """The toxicity of every document; labels of a fifth of them are held out from learning."""
    docs = spark.read.parquet(f"{location}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    labels = label_sample(spark.read.parquet(f"{location}/labels.parquet").where(~held_out))
    model = learn_toxicity(docs.join(F.broadcast(labels), "doc_id"))
    scored = with_toxicity(docs, model)
    predicted = F.when(F.col("toxicity") >= 0.5, 1).otherwise(0)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), predicted.alias("predicted"), F.size("toxic_passages").alias("n_passages"))
