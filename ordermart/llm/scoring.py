"""Score documents by a subword language model that sums over all segmentations."""

from __future__ import annotations

import dataclasses
import itertools
import math
import os
import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.llm.shared import stored
from ordermart.llm.words import mix, text_bytes

_START = "▁".encode()
_BASE = np.uint64(0x9E3779B97F4A7C13)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SLOTS = 20
_CELLS = 1 << 18
_HELD_BYTES = 1 << 22


@dataclasses.dataclass
class Pieces:
    """Subword pieces as bytes, with the natural logarithm of each one's probability; ``end`` closes a text."""

    strings: list[bytes]
    log_p: np.ndarray
    end: float = -10.0


def load_pieces(path: str) -> Pieces:
    """The pieces of a SentencePiece model, and all single bytes, so that every word has a segmentation.

    Scores of unigram models are log probabilities.  Merge models score pieces by rank, 0, -1, -2 and so on;
    there a piece weighs the inverse of its rank, as word frequencies do.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    scores: dict[bytes, float] = {}
    for k in range(model.get_piece_size()):
        if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k) or model.is_unused(k)):
            scores[model.id_to_piece(k).encode()] = model.get_score(k)
    score = np.array(list(scores.values()))
    if len(score) and np.array_equal(score, np.round(score)):
        score = -np.log(10 - score)
    single = [bytes([b]) for b in range(256) if bytes([b]) not in scores]
    score = np.concatenate((score, np.full(len(single), score.min() if len(score) else 0.0)))
    return Pieces([*scores, *single], score - np.logaddexp.reduce(score))


class PieceFinder:
    """Finds all pieces in words.

    A block holds words of one length.  Which pieces they contain never changes while probabilities are
    fitted, so they are looked up once and kept.  A cell is an (end, word) position of a block; its arcs are
    the pieces that end there, a single byte at least.
    """

    def __init__(self, strings: list[bytes]):
        self.sizes = np.array([len(s) for s in strings])
        self.dtype = np.min_scalar_type(len(strings))
        self.hashes = mix(np.array([reduce(lambda h, b: (h * int(_BASE) + b + 1) % (1 << 64), reversed(s), 0) for s in strings], np.uint64))
        self.tables, left = [], np.arange(len(strings))
        while len(left):
            table = np.full(1 << _SLOTS, -1, np.int32)
            slot = self._slot(self.hashes[left], len(self.tables))
            table[slot] = left
            self.tables.append(table)
            left = left[table[slot] != left]

    @staticmethod
    def _slot(hashes: np.ndarray, table: int) -> np.ndarray:
        return (hashes >> np.uint64(44 - 20 * table)) & np.uint64((1 << _SLOTS) - 1) if table < 3 else mix(hashes + np.uint64(table)) >> np.uint64(64 - _SLOTS)

    def _find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(place, piece) of the wanted hashes that are pieces."""
        places, found, left = [], [], np.arange(len(wanted))
        for k, table in enumerate(self.tables):
            piece = table[self._slot(wanted, k)]
            taken = np.flatnonzero(piece >= 0)
            same = self.hashes[piece[taken]] == wanted[taken]
            places.append(left[taken[same]])
            found.append(piece[taken[same]])
            # A piece is in a later table only if another one took its place here.
            left, wanted = left[taken[~same]], wanted[taken[~same]]
        return np.concatenate(places), np.concatenate(found)

    def blocks(self, words: pa.Array, times: np.ndarray) -> Iterator[dict]:
        """The blocks of ``words``, those seen in training (``times`` over 0) apart from others."""
        words = words.cast(pa.large_binary())
        offsets = np.frombuffer(words.buffers()[1], np.int64)[words.offset : words.offset + len(words) + 1]
        data = np.frombuffer(words.buffers()[2] or b"", np.uint8)
        kind = np.diff(offsets) * 2 + (times > 0)
        order = np.argsort(kind, kind="stable")
        for group in np.split(order, np.flatnonzero(np.diff(kind[order])) + 1) if len(order) else ():
            length = int(kind[group[0]] // 2)
            step = max(1, _CELLS // (length + len(_START)))
            for lo in range(0, len(group), step):
                own = group[lo : lo + step]
                letters = data[offsets[own] + np.arange(length)[:, None]]
                starts = np.repeat(np.frombuffer(_START, np.uint8)[:, None], len(own), 1)
                count, found = self._arcs(np.concatenate((starts, letters)))
                yield {
                    "size": length + len(_START),
                    "n_known": len(own) * int(kind[group[0]] % 2),
                    "n_times": int(times[own].sum()),
                    "words": np.ascontiguousarray(letters.T).tobytes(),
                    "times": times[own].astype(np.int64).tobytes(),
                    "arcs": count.astype(np.uint8).tobytes(),
                    "pieces": found.astype(self.dtype).tobytes(),
                }

    def _arcs(self, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many arcs each cell has, and the pieces of all arcs by cell."""
        size, rows = letters.shape
        power, inverse = np.full((2, size), np.array([[_BASE], [_INVERSE]]))
        power[0] = inverse[0] = 1
        power, inverse = np.cumprod(power), np.cumprod(inverse)
        sums = np.zeros((size + 1, rows), np.uint64)
        np.cumsum((letters + np.uint64(1)) * power[:, None], axis=0, out=sums[1:])
        cells, found = [], []
        for length in np.unique(self.sizes[self.sizes <= size]).tolist():
            windows = (sums[length:] - sums[:-length]) * inverse[: size - length + 1, None]
            place, piece = self._find(mix(windows.ravel()))
            cells.append(place + (length - 1) * rows)
            found.append(piece)
        cells = np.concatenate(cells)
        return np.bincount(cells, minlength=size * rows), np.concatenate(found)[np.argsort(cells, kind="stable")]


class Lattice:
    """Forward and backward recursions over all segmentations of the words of a block."""

    def __init__(self, pieces: Pieces):
        self.log_p = pieces.log_p
        self.sizes = np.array([len(s) for s in pieces.strings])
        self.dtype = np.min_scalar_type(len(pieces.strings))

    def _forward(self, size: int, count: np.ndarray, piece: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Log probability of each prefix, and the source, first arc and share of mass that each arc brings its cell."""
        rows = len(count) // size
        first = np.concatenate(([0], np.cumsum(count, dtype=np.int64)))
        source = np.repeat(np.arange(rows, len(count) + rows), count) - self.sizes[piece] * rows
        log_p = self.log_p[piece]
        if rows == 1:
            return *self._forward_one(first.tolist(), source.tolist(), log_p.tolist()), source, first
        alpha, share = np.zeros(len(count) + rows), np.empty(len(piece))
        for cell in range(0, len(count), rows):
            lo, hi = first[cell], first[cell + rows]
            starts, own = first[cell : cell + rows] - lo, count[cell : cell + rows]
            mass = alpha[source[lo:hi]] + log_p[lo:hi]
            top = np.maximum.reduceat(mass, starts)
            mass = np.exp(mass - np.repeat(top, own))
            total = np.add.reduceat(mass, starts)
            alpha[cell + rows : cell + 2 * rows] = top + np.log(total)
            share[lo:hi] = mass / np.repeat(total, own)
        return alpha, share, source, first

    @staticmethod
    def _forward_one(first: list[int], source: list[int], log_p: list[float]) -> tuple[np.ndarray, np.ndarray]:
        """The same for a single word, where plain numbers beat arrays of one: it may be an encoded image."""
        alpha, share = [0.0], []
        for lo, hi in itertools.pairwise(first):
            mass = [alpha[source[k]] + log_p[k] for k in range(lo, hi)]
            top = max(mass)
            mass = [math.exp(x - top) for x in mass]
            total = sum(mass)
            alpha.append(top + math.log(total))
            share.extend([x / total for x in mass])
        return np.array(alpha), np.array(share)

    def _read(self, block: dict) -> tuple[int, np.ndarray, np.ndarray]:
        return block["size"], np.frombuffer(block["arcs"], np.uint8), np.frombuffer(block["pieces"], self.dtype)

    def log_likelihoods(self, block: dict) -> np.ndarray:
        """The logarithm of each word's probability, over all ways to segment it."""
        size, count, piece = self._read(block)
        return self._forward(size, count, piece)[0][-(len(count) // size) :]

    def expected_counts(self, block: dict) -> np.ndarray:
        """How often each piece is used in a block, segmentations weighted by their probability.

        Going back from the end of a word, each cell deals its uses to its arcs by their shares.
        """
        size, count, piece = self._read(block)
        _, share, source, first = self._forward(size, count, piece)
        rows = len(count) // size
        uses = np.zeros(len(count) + rows)
        uses[-rows:] = np.frombuffer(block["times"], np.int64)
        if rows == 1:
            total, used, start, bounds = uses.tolist(), share.tolist(), source.tolist(), first.tolist()
            for cell in range(size - 1, -1, -1):
                for k in range(bounds[cell], bounds[cell + 1]):
                    used[k] *= total[cell + 1]
                    total[start[k]] += used[k]
            return np.bincount(piece, used, len(self.log_p))
        for cell in range(len(count) - rows, -1, -rows):
            lo, hi = first[cell], first[cell + rows]
            share[lo:hi] *= np.repeat(uses[cell + rows : cell + 2 * rows], count[cell : cell + rows])
            np.add.at(uses, source[lo:hi], share[lo:hi])
        return np.bincount(piece, share, len(self.log_p))


_BLOCK = T.StructType([T.StructField("size", T.IntegerType()), T.StructField("n_known", T.LongType()), T.StructField("n_times", T.LongType()), *(T.StructField(name, T.BinaryType()) for name in ("words", "times", "arcs", "pieces"))])


def _word_blocks(words: DataFrame, strings: list[bytes]) -> DataFrame:
    """(word, times) as blocks with the pieces that each word contains."""
    shared = words.sparkSession.sparkContext.broadcast(strings)
    schema = pa.schema([("size", pa.int32()), ("n_known", pa.int64()), ("n_times", pa.int64()), *((name, pa.binary()) for name in ("words", "times", "arcs", "pieces"))])

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder, held = PieceFinder(shared.value), []
        # Larger blocks mean fewer steps for each word.
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                held.append(batch)
            if held and (batch is None or sum(b.nbytes for b in held) >= _HELD_BYTES):
                word, times = (pa.concat_arrays([b.column(k) for b in held]) for k in (0, 1))
                held = []
                for block in finder.blocks(word, times.to_numpy(zero_copy_only=False)):
                    yield pa.RecordBatch.from_pylist([block], schema)

    return words.select("word", "times").mapInArrow(found, _BLOCK)


def _reestimated(pieces: Pieces, blocks: DataFrame, ends: int) -> Pieces:
    """Piece probabilities after one round of expectation-maximisation over the blocks of all known words."""
    shared = blocks.sparkSession.sparkContext.broadcast(pieces)

    def expected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice, total = Lattice(shared.value), 0
        for batch in batches:
            for block in batch.to_pylist():
                total = total + lattice.expected_counts(block)
        if np.ndim(total):
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], ["piece", "n"])

    counts = np.zeros(len(pieces.strings))
    for row in blocks.select("size", "times", "arcs", "pieces").mapInArrow(expected, "piece int, n double").groupBy("piece").agg(F.sum("n").alias("n")).collect():
        counts[row.piece] = row.n
    # Pieces that the corpus lacks keep a share by their own scores: together one use for each thousand pieces.
    counts += np.exp(pieces.log_p) * len(counts) / 1000 + 1e-4
    total = counts.sum() + ends + 1
    return Pieces(pieces.strings, np.log(counts / total), float(np.log((ends + 1) / total)))


def score_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", learn_col: str = "learn", rounds: int = 5) -> DataFrame:
    """(id, learn, n_tokens, n_known, train_tokens, base_score, score) of each document.

    Tokens are words, A-Z in lower case, and one end for each text; null texts are empty.  ``score`` is the
    base-10 logarithm of a text's probability: the product over its words of the sum over all segmentations
    into pieces of the vocabulary file ``vocabulary``.  Piece probabilities start from the file's scores and
    are fitted to the documents where ``learn`` is true, in ``rounds`` rounds over all their words.
    ``base_score`` is that of a word model with add-one smoothing, ``n_known`` the tokens among
    ``train_tokens`` learned.

    Documents travel as counts of numbered words in chunks of one task's batch, so each distinct word of a
    chunk, not each word, meets the corpus counts.
    """
    spark = docs.sparkSession
    id_field = T.StructField("id", docs.schema[id_col].dataType)
    schema = T.StructType([T.StructField("chunk", T.LongType()), T.StructField("place", T.IntegerType()), T.StructField("word", T.BinaryType()), T.StructField("times", T.LongType()), id_field, T.StructField("learn", T.BooleanType()), T.StructField("bag", T.BinaryType())])

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for chunk, batch in enumerate(batches, first):
            places: dict[bytes, int] = {}
            learn, bags, learned = batch.column(2).to_pylist(), [], [np.zeros(0, np.int64)]
            for text, own in zip(text_bytes(batch.column(1)), learn, strict=True):
                words = np.fromiter((places.setdefault(w, len(places)) for w in text.as_py().lower().split()), np.int32)
                place, times = np.unique(words, return_counts=True)
                bags.append(zlib.compress(np.diff(place, prepend=0).astype(np.int32).tobytes() + times.astype(np.int32).tobytes(), 1))
                if own:
                    learned.append(words)
            times = np.bincount(np.concatenate(learned).astype(np.int64), minlength=len(places))
            n, m = len(places), len(bags)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(n + m, chunk)),
                    pa.array(np.concatenate((np.arange(n), np.full(m, n))).astype(np.int32)),
                    pa.array([*places, *[None] * m], pa.binary()),
                    pa.array(np.concatenate((times, np.zeros(m, np.int64)))),
                    pa.concat_arrays([pa.nulls(n, batch.column(0).type), batch.column(0)]),
                    pa.array([*[None] * n, *learn], pa.bool_()),
                    pa.array([*[None] * n, *bags], pa.binary()),
                ],
                schema.names,
            )

    numbered_docs = docs.select(id_col, text_col, F.coalesce(F.col(learn_col), F.lit(False)))
    rows = stored(numbered_docs.mapInArrow(numbered, schema), "chunks")
    pieces = load_pieces(vocabulary)
    words = rows.where("word is not null").groupBy("word").agg(F.sum("times").alias("times"))
    blocks = stored(_word_blocks(words, pieces.strings), "words")
    ends = rows.where("bag is not null and learn").count()
    known = blocks.where("n_known > 0")
    distinct, tokens = known.agg(F.coalesce(F.sum("n_known"), F.lit(0)), F.coalesce(F.sum("n_times"), F.lit(0))).first()
    tokens, distinct = tokens + ends, distinct + (ends > 0)

    for _ in range(rounds):
        pieces = _reestimated(pieces, known, ends)
    pieces = spark.sparkContext.broadcast(pieces)
    base = float(np.log10(tokens + distinct + 1))

    def likelihoods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(pieces.value)
        for batch in batches:
            for block in batch.to_pylist():
                log_p = lattice.log_likelihoods(block) / np.log(10)
                ends_at = np.arange(len(log_p) + 1, dtype=np.int32) * np.int32(block["size"] - len(_START))
                words = pa.Array.from_buffers(pa.binary(), len(log_p), [None, pa.py_buffer(ends_at), pa.py_buffer(block["words"])])
                yield pa.RecordBatch.from_arrays([words, pa.array(np.frombuffer(block["times"], np.int64)), pa.array(log_p)], ["word", "known", "log_p"])

    scored = blocks.select("size", "words", "times", "arcs", "pieces").mapInArrow(likelihoods, "word binary, known long, log_p double")
    places = rows.where("word is not null").select("chunk", "place", "word").join(scored, "word").select("chunk", "place", "known", "log_p")
    both = places.unionByName(rows.where("bag is not null").select("chunk", "place", "id", "learn", "bag"), allowMissingColumns=True)
    result = T.StructType([T.StructField(id_col, id_field.dataType), T.StructField("learn", T.BooleanType()), T.StructField("n_tokens", T.LongType()), T.StructField("n_known", T.LongType()), T.StructField("base_score", T.DoubleType()), T.StructField("score", T.DoubleType())])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, parts, table = None, [], None
        for batch in batches:
            chunks, is_doc = batch.column(0).to_numpy(), batch.column(6).is_valid().to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero((np.diff(chunks) != 0) | (np.diff(is_doc.astype(np.int8)) != 0)) + 1).tolist(), len(chunks)]
            for lo, hi in zip(cuts[:-1], cuts[1:], strict=True) if len(chunks) else ():
                if chunks[lo] != chunk:
                    chunk, parts, table = chunks[lo], [], None
                if not is_doc[lo]:
                    parts.append((batch.column(2)[lo:hi].to_numpy(zero_copy_only=False), batch.column(3)[lo:hi].to_numpy(zero_copy_only=False)))
                    continue
                if table is None:
                    count, log_p = (np.concatenate(x) for x in zip(*parts, strict=True)) if parts else (np.zeros(0), np.zeros(0))
                    table, parts = (count > 0, np.log10(count + 1) - base, log_p), []
                numbers = []
                for bag in batch.column(6)[lo:hi].to_pylist():
                    place, times = np.frombuffer(zlib.decompress(bag), np.int32).reshape(2, -1)
                    place = np.cumsum(place)
                    numbers.append((times.sum() + 1, times[table[0][place]].sum() + (ends > 0), times @ table[1][place] + np.log10(ends + 1) - base, times @ table[2][place] + pieces.value.end / np.log(10)))
                n_tokens, n_known, base_score, score = (np.array(x) for x in zip(*numbers, strict=True))
                yield pa.RecordBatch.from_arrays([batch.column(4)[lo:hi], batch.column(5)[lo:hi], pa.array(n_tokens.astype(np.int64)), pa.array(n_known.astype(np.int64)), pa.array(base_score), pa.array(score)], result.names)

    order = both.select("chunk", "place", "known", "log_p", "id", "learn", "bag")
    # A chunk's words come by their numbers, then its documents.
    dealt = order.repartition("chunk").sortWithinPartitions("chunk", F.col("bag").isNotNull(), "place").mapInArrow(summed, result)
    return dealt.select(id_col, F.col("learn").alias(learn_col), "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")


def likelihood_report(spark: SparkSession, location: str, vocabulary: str | None = None) -> DataFrame:
    """Model and base scores of every document; a seventh of them is held out from learning.

    ``vocabulary`` is a SentencePiece model file, by default piece_bpe_32k.model in the folder TOKENIZER_DIR.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 2
    docs = spark.read.parquet(f"{location}/documents.parquet").select("doc_id", "text", (~held_out).alias("learn"))
    return score_documents(docs, vocabulary).withColumn("learn", ~F.col("learn")).withColumnRenamed("learn", "held_out")
