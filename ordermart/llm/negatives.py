"""Hard negatives for training embedding models: rows of another label that score just below an anchor's positives.

Scores are exact integer inner products.  Each matrix product runs in float32 modulo several small primes, where no
sum can be rounded, and the Chinese remainder theorem gives back the signed result.  Anchors meet all rows in
tiles: a task holds one group of anchors, reads one slice of the rows as a stream and returns its best few.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm.shared import stored

EXACT = 1 << 24  # whole numbers up to here are exact in float32
DEPTH = 4096  # components multiplied before sums are reduced again
GROUP_BYTES = 1 << 24
TILE_PAIRS = 1 << 32
STEP = (256, 4096)  # anchors and rows multiplied at a time


def _primes_below(top: int) -> Iterator[int]:
    for n in range(top, 2, -1):
        if all(n % d for d in range(2, int(n**0.5) + 1)):
            yield n


def _balanced(x: np.ndarray, p: int) -> np.ndarray:
    """The remainder of each whole number modulo the odd ``p`` between -(p-1)/2 and (p-1)/2, in place."""
    x -= np.rint(x * np.float32(1 / p)) * np.float32(p)
    return x


class ResidueProducts:
    """Exact products of integer matrices with ``size`` columns and components up to ``largest``."""

    def __init__(self, size: int, largest: int):
        bound = max(size, 1) * largest * largest
        if bound >= 1 << 62:
            raise ValueError("inner products of these vectors don't fit into 64 bits")
        self.kind = np.int32 if bound < 1 << 30 else np.int64
        self.primes, product = [], 1
        primes = _primes_below(2 * int((EXACT / min(max(size, 1), DEPTH)) ** 0.5) - 1)
        while product <= 2 * bound:
            self.primes.append(next(primes))
            product *= self.primes[-1]

    def residues(self, matrix: np.ndarray) -> list[np.ndarray]:
        """The components modulo each prime."""
        found = [np.mod(matrix, p) for p in self.primes]
        return [np.where(r > p // 2, r - p, r).astype(np.float32) for r, p in zip(found, self.primes, strict=True)]

    def product(self, a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
        """``a @ b.T`` from the residues of both."""
        digits: list[np.ndarray] = []
        for k, p in enumerate(self.primes):
            total = np.zeros((len(a[k]), len(b[k])), np.float32)
            for at in range(0, a[k].shape[1], DEPTH):
                part = a[k][:, at : at + DEPTH] @ b[k][:, at : at + DEPTH].T
                # The first step may miss by one p, as the quotient is rounded; the second can't.
                total += _balanced(_balanced(part, p), p)
                total = _balanced(total, p)
            # Mixed radix: each digit is what the earlier ones leave of this remainder.
            for q, digit in zip(self.primes, digits, strict=False):
                inverse = pow(q, -1, p)
                total = _balanced((total - digit) * np.float32(inverse - p if inverse > p // 2 else inverse), p)
            digits.append(total)
        result = np.zeros(digits[0].shape, self.kind)
        for digit, p in zip(reversed(digits), reversed(self.primes), strict=True):
            result = result * self.kind(p) + digit.astype(self.kind)
        return result


def _best(scores: np.ndarray, ids: np.ndarray, count: int, lowest: int) -> tuple[np.ndarray, np.ndarray]:
    """Per row the ``count`` highest scores and their ids; of equal scores, earlier columns first.  Changes ``scores``."""
    rows, at = np.arange(len(scores)), []
    found = np.empty((len(scores), count), np.int64)
    for k in range(count):
        at.append(scores.argmax(1))
        found[:, k] = scores[rows, at[-1]]
        scores[rows, at[-1]] = lowest
    return found, ids[np.stack(at, 1)]


@dataclasses.dataclass
class _Vectors:
    """Whole-number vectors as a table of (id, label, vector, anchor), and what is known of all of them."""

    table: DataFrame
    rows: int
    anchors: int
    size: int
    largest: int


def _whole_vectors(vectors: DataFrame, anchors: Column, scale: float, id_col: str, vector_col: str, label_col: str) -> _Vectors:
    """Components become floor(scale * x), packed in 32 bits each.  Labels are compared by a 64-bit hash."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3).cast(pa.list_(pa.float64()))
            values = np.floor(lists.flatten().to_numpy(zero_copy_only=False) * scale)
            ends = np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False)))).astype(np.int64)
            bad = np.concatenate(([0], np.cumsum(~np.isfinite(values))))[ends]
            whole = np.flatnonzero(np.diff(bad) == 0)
            values = np.where(np.isfinite(values), values, 0)
            largest = [float(np.abs(values[ends[k] : ends[k + 1]]).max(initial=0)) for k in whole]
            values = np.clip(values, -(1 << 31), (1 << 31) - 1).astype(np.int32)
            data = [values[ends[k] : ends[k + 1]].tobytes() for k in whole]
            kept = [c.take(pa.array(whole)) for c in batch.columns[:3]]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(data, pa.binary()), pa.array(largest, pa.float64())], ["id", "label", "anchor", "vector", "largest"])

    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(label_col).alias("label"), F.coalesce(anchors, F.lit(False)).alias("anchor"), F.col(vector_col).alias("vector"))
    rows = rows.where(vectors[id_col].isNotNull() & vectors[label_col].isNotNull() & vectors[vector_col].isNotNull())
    rows = rows.mapInArrow(packed, "id long, label long, anchor boolean, vector binary, largest double")
    once = rows.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor", "largest")).alias("row")).select("id", "row.*")
    table = stored(once, "whole-vectors")
    n, anchored, size, largest = table.agg(F.count("id"), F.count_if("anchor"), F.max(F.length("vector")), F.max("largest")).first()
    return _Vectors(table.select("id", "label", "anchor", "vector"), n, anchored, (size or 0) // 4, int(largest or 0))


def _in_tiles(vectors: _Vectors, anchors: DataFrame, pick: Callable, schema: str) -> DataFrame:
    """``pick(anchor rows, stream of row blocks)`` for every group of anchors and slice of rows.

    ``anchors`` has id, label, vector and positives.  A block is (ids, labels, residues), ordered by label and id.
    """
    groups = -(-vectors.anchors * max(vectors.size, 1) * 4 // GROUP_BYTES) or 1
    tasks = int(vectors.table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slices = max(-(-tasks // groups), -(-vectors.rows * vectors.anchors // groups // TILE_PAIRS), 1)
    size, products = vectors.size, ResidueProducts(vectors.size, vectors.largest)
    group, part = F.pmod(F.xxhash64("id"), F.lit(groups)), F.pmod(F.xxhash64("id"), F.lit(slices))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    left = anchors.select(group.alias("group"), every(slices).alias("slice"), F.lit(0).alias("side"), "label", "id", "vector", "positives")
    right = vectors.table.select(every(groups).alias("group"), part.alias("slice"), F.lit(1).alias("side"), "label", "id", "vector", F.lit(None).cast(anchors.schema["positives"].dataType).alias("positives"))

    def matrix(column: pa.Array) -> np.ndarray:
        """Vectors as rows; shorter ones end in zeros."""
        return np.frombuffer(b"".join(v.ljust(4 * size, b"\0") for v in column.to_pylist()), np.int32).reshape(len(column), size)

    def tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, held, picked = None, [], None
        for batch in batches:
            keys = np.stack([batch.column(k).to_numpy() for k in range(3)], 1)
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1).tolist(), len(keys)]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                if a == b:
                    continue
                rows, key = batch.slice(a, b - a), tuple(keys[a, :2])
                if key != tile:
                    if picked:
                        yield from picked.result()
                    tile, held, picked = key, [], None
                if keys[a, 2] == 0:
                    held.append(rows)
                elif held:
                    if picked is None:
                        anchor = pa.Table.from_batches(held).combine_chunks()
                        columns = [anchor.column(k).combine_chunks() for k in (4, 3, 5, 6)]
                        picked = pick(products, columns[0].to_numpy(), columns[1].to_numpy(), products.residues(matrix(columns[2])), columns[3])
                    for at in range(0, len(rows), STEP[1]):
                        block = rows.slice(at, STEP[1])
                        picked.add(block.column(4).to_numpy(), block.column(3).to_numpy(), products.residues(matrix(block.column(5))))
        if picked:
            yield from picked.result()

    return left.union(right).repartition("group", "slice").sortWithinPartitions("group", "slice", "side", "label", "id").mapInArrow(tiles, schema)


class _Top:
    """The best ``count`` rows so far for each of some lists; equal scores go by id."""

    LEAST = -(1 << 62)

    def __init__(self, lists: int, count: int):
        self.count = count
        self.scores = np.full((lists, count), self.LEAST)
        self.ids = np.zeros((lists, count), np.int64)

    def add(self, at: np.ndarray, scores: np.ndarray, ids: np.ndarray, lowest: int) -> None:
        """Offer ``scores`` (a row for each list of ``at``, a column for each of ``ids``); ``lowest`` marks what doesn't count."""
        new, own = _best(scores, ids, min(self.count, len(ids)), lowest)
        scores = np.concatenate([self.scores[at], np.where(new == lowest, self.LEAST, new)], 1)
        ids = np.concatenate([self.ids[at], own], 1)
        order = np.lexsort((ids, -scores), axis=-1)[:, : self.count]
        self.scores[at], self.ids[at] = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(list, id, score) of all that was found."""
        at, k = np.nonzero(self.scores > self.LEAST)
        return at, self.ids[at, k], self.scores[at, k]


class _Positives:
    """The closest rows of each anchor's own label."""

    def __init__(self, count: int, products: ResidueProducts, ids: np.ndarray, labels: np.ndarray, residues: list[np.ndarray], _: pa.Array):
        self.products, self.ids, self.labels, self.residues = products, ids, labels, residues
        self.top = _Top(len(ids), count)

    def add(self, ids: np.ndarray, labels: np.ndarray, residues: list[np.ndarray]) -> None:
        lowest = np.iinfo(self.products.kind).min
        for label in np.unique(labels):
            rows, anchors = np.flatnonzero(labels == label), np.flatnonzero(self.labels == label)
            own = [r[rows] for r in residues]
            for k in range(0, len(anchors), STEP[0]):
                at = anchors[k : k + STEP[0]]
                scores = self.products.product([r[at] for r in self.residues], own)
                scores[self.ids[at][:, None] == ids[rows]] = lowest
                self.top.add(at, scores, ids[rows], lowest)

    def result(self) -> Iterator[pa.RecordBatch]:
        at, ids, scores = self.top.found()
        yield pa.RecordBatch.from_arrays([pa.array(self.ids[at]), pa.array(ids), pa.array(scores)], ["anchor_id", "positive_id", "positive_score"])


class _Negatives:
    """For each positive of an anchor, the best rows of other labels within its window of scores."""

    def __init__(self, count: int, window: tuple[int, int], products: ResidueProducts, ids: np.ndarray, labels: np.ndarray, residues: list[np.ndarray], positives: pa.Array):
        self.products, self.ids, self.labels, self.residues = products, ids, labels, residues
        flat = positives.flatten()
        self.anchor = np.repeat(np.arange(len(ids)), positives.value_lengths().to_numpy(zero_copy_only=False))
        self.positive, self.score = flat.field("positive_id").to_numpy(), flat.field("positive_score").to_numpy()
        # Python's division rounds down, also below zero: the lowest score is rounded up, the highest down.
        self.low = np.array([-(-window[0] * s // 100) for s in self.score.tolist()], np.int64)
        self.high = np.array([window[1] * s // 100 for s in self.score.tolist()], np.int64)
        self.first = np.searchsorted(self.anchor, np.arange(len(ids) + 1))
        self.top = _Top(len(self.anchor), count)

    def add(self, ids: np.ndarray, labels: np.ndarray, residues: list[np.ndarray]) -> None:
        lowest = np.iinfo(self.products.kind).min
        order = np.argsort(ids, kind="stable")
        ids, labels, residues = ids[order], labels[order], [r[order] for r in residues]
        for k in range(0, len(self.ids), STEP[0]):
            at = np.arange(k, min(k + STEP[0], len(self.ids)))
            scores = self.products.product([r[at] for r in self.residues], residues)
            scores[self.labels[at][:, None] == labels] = lowest
            for n in range(int(np.diff(self.first)[at].max(initial=0))):
                lists = self.first[at] + n
                own = np.flatnonzero(lists < self.first[at + 1])
                lists = lists[own]
                low, high = (x[lists][:, None].astype(scores.dtype) for x in (self.low, self.high))
                inside = scores[own]
                inside[(inside > high) | (inside < low)] = lowest
                self.top.add(lists, inside, ids, lowest)

    def result(self) -> Iterator[pa.RecordBatch]:
        at, ids, scores = self.top.found()
        columns = [self.ids[self.anchor[at]], self.positive[at], self.score[at], ids, scores]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])


def hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 3,
    window: tuple[int, int] = (50, 95),
    scale: float = 256.0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows that ``anchors`` selects.

    Components count as floor(scale * x).  An anchor's positives are its ``positives`` best other rows of the same
    label.  For each, the ``negatives`` best rows of other labels are returned that score between ``window`` percent
    of the positive; a positive with a score below zero has none.  Equal scores go by id.

    Rows without an id, a label or a vector, and those with a component that is null or not finite take no part.
    Of rows that share an id, the one with the lowest hash of its label and the lowest vector counts.  Shorter
    vectors are filled up with zeros.  Components so large that scores could pass 64 bits raise a ValueError.
    """
    known = _whole_vectors(vectors, anchors, scale, id_col, vector_col, label_col)
    chosen = known.table.where("anchor").drop("anchor")
    none = F.lit(None).cast("array<struct<positive_id: long, positive_score: long>>").alias("positives")
    close = _in_tiles(known, chosen.select("*", none), partial(_Positives, positives), "anchor_id long, positive_id long, positive_score long")
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id"))
    close = close.withColumn("place", place).where(F.col("place") <= positives)
    close = close.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    with_positives = stored(chosen.join(close, "id"), "anchors-with-positives")
    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    found = _in_tiles(known, with_positives, partial(_Negatives, negatives, window), schema)
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    columns = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    return found.withColumn("rank", rank).where(F.col("rank") <= negatives).select(columns)
