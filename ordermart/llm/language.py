"""Language identification by rank-order profiles of byte n-grams."""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.llm.words import chunks, text_bytes

UNDETERMINED = "und"

_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[128:] = np.arange(128, 256)
for _a in range(26):
    _LETTERS[[65 + _a, 97 + _a]] = 97 + _a


def _grams(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Codes of the 1-, 2- and 3-grams that begin at each byte; 0 where a text ends before.

    Letters are taken in lower case (A-Z), other ASCII as a space; grams with two spaces in a row are 0.
    """
    letters = _LETTERS[data].astype(np.uint32)
    space = letters == 32
    double = np.zeros(len(data) + 2, bool)
    double[: max(len(data) - 1, 0)] = space[:-1] & space[1:]
    code = letters.copy()
    code[space] = 0
    yield code
    ends = offsets[1:][np.diff(offsets) > 0]
    for n in (2, 3):
        code = np.zeros(len(data), np.uint32)
        for k in range(n):
            code[: len(data) - k] |= letters[k:] << np.uint32(8 * (n - 1 - k))
        code[double[: len(data)]] = 0
        if n == 3:
            code[double[1 : len(data) + 1]] = 0
        for k in range(1, n):
            code[np.maximum(ends - k, 0)] = 0
        yield code


@dataclasses.dataclass(frozen=True)
class Profiles:
    """The most frequent n-grams of each language in order, as gram codes."""

    languages: list[str]
    grams: list[list[int]]
    size: int


def learn_profiles(
    labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", size: int = 400, sample_docs: int = 4000, max_languages: int = 1000
) -> Profiles:
    """The ``size`` most frequent n-grams of each language in ``labelled``.

    Of a language with more than ``sample_docs`` documents, about so many are taken, by a hash of the text.
    Rows without text or language are ignored.  Over ``max_languages`` labels raise an error, as the profiles
    would then not fit in a broadcast.
    """
    labelled = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang is not null and text is not null")
    counts = labelled.groupBy("lang").count().limit(max_languages + 1).collect()
    if len(counts) > max_languages:
        raise ValueError(f"more than {max_languages} languages")
    if not counts:
        return Profiles([], [], size)
    share = F.create_map(*[x for row in counts for x in (F.lit(row.lang), F.lit(min(1.0, sample_docs / row["count"])))])
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            for lang in dict.fromkeys(langs):
                for _, _, data, offsets in chunks(batch.column(1).filter(pa.array(langs == lang))):
                    grams, times = np.unique(np.concatenate(list(_grams(data, offsets))), return_counts=True)
                    keep = grams > 0
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * int(keep.sum())), pa.array(grams[keep].astype(np.int32)), pa.array(times[keep])], ["lang", "gram", "n"])

    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = sample.mapInArrow(counted, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).withColumn("rank", rank).where(F.col("rank") <= size)
    rows = top.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("rank", "gram"))).gram.alias("grams")).orderBy("lang").collect()
    return Profiles([row.lang for row in rows], [row.grams for row in rows], size)


class _Ranker:
    """Out-of-place distances of texts to all profiles."""

    def __init__(self, profiles: Profiles):
        self.size = profiles.size
        known = np.unique(np.concatenate([np.array(g, np.int64) for g in profiles.grams]))
        # N-grams that no profile holds share the last place.
        self.place = np.full(1 << 24, len(known), np.int32)
        self.place[known] = np.arange(len(known))
        self.ranks = np.full((len(profiles.grams), len(known) + 1), self.size, np.int32)
        for lang, grams in enumerate(profiles.grams):
            self.ranks[lang, self.place[grams]] = np.arange(len(grams))

    def _ranked(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, rank, n-gram) of the most frequent n-grams of each text; of equally frequent ones, lower codes first."""
        owner = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64) << np.uint64(24), np.diff(offsets))
        keys = np.sort(np.concatenate([owner[grams > 0] | grams[grams > 0] for grams in _grams(data, offsets)]))
        first = np.flatnonzero(np.diff(keys, prepend=np.uint64(0)))
        keys, times = keys[first], np.diff(first, append=len(keys)).astype(np.uint64)
        most = times.max(initial=np.uint64(0))
        bits, low = np.uint64(24 + int(most).bit_length()), np.uint64((1 << 24) - 1)
        keys = np.sort((keys >> np.uint64(24) << bits) | (most - times << np.uint64(24)) | (keys & low))
        doc = (keys >> bits).astype(np.int64)
        rank = np.arange(len(keys)) - np.searchsorted(doc, np.arange(len(offsets) - 1))[doc]
        top = rank < self.size
        return doc[top], rank[top], (keys[top] & low).astype(np.int64)

    def best(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each text, the closest profile and 1 - distance / largest possible distance.

        An n-gram that a profile lacks costs the largest distance, ``size``.
        """
        docs = len(offsets) - 1
        doc, own, grams = self._ranked(data, offsets)
        place = self.place[grams]
        distance = np.stack([np.bincount(doc, np.where(ranks[place] < self.size, np.abs(ranks[place] - own), self.size), docs) for ranks in self.ranks], 1)
        best = distance.argmin(1)
        largest = np.bincount(doc, minlength=docs) * self.size
        return best, np.where(largest > 0, 1 - distance[np.arange(docs), best] / np.maximum(largest, 1), 0.0)


def _has_letter(text: bytes) -> bool:
    return any(c.isalpha() for c in text.decode("utf-8", "replace"))


def with_language(docs: DataFrame, profiles: Profiles, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to ``docs``, replacing columns of these names.

    A text's most frequent n-grams are compared by rank with each profile; the score is 1 minus the distance
    as a share of the largest possible one.  A text that shares no n-gram with any profile is equally far from
    all and gets the first language with score 0.  Null texts, texts without a letter, and all texts when there
    is no profile get ``und`` and 0.
    """
    shape = T.StructType().add("lang_pred", "string").add("score", "double")
    shared = docs.sparkSession.sparkContext.broadcast(profiles)
    rankers: list[_Ranker] = []

    @F.arrow_udf(returnType=shape)
    def identified(texts: pa.Array) -> pa.Array:
        profiles = shared.value
        if profiles.languages and not rankers:
            rankers.append(_Ranker(profiles))
        texts = text_bytes(texts)
        lang, score = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        for row, _, data, offsets in chunks(texts, 1 << 19) if rankers else ():
            best, close = rankers[0].best(data, offsets)
            ascii_letters = np.concatenate(([0], np.cumsum((_LETTERS[data] != 32) & (data < 128))))[offsets]
            for k, found in enumerate(np.diff(ascii_letters) > 0):
                if found or _has_letter(texts[row + k].as_py()):
                    lang[row + k], score[row + k] = profiles.languages[best[k]], close[k]
        return pa.StructArray.from_arrays([pa.array(lang), pa.array(score)], shape.names)

    own = docs.drop("lang_pred", "score").withColumn("_language", identified(text_col))
    return own.select("*", "_language.lang_pred", "_language.score").drop("_language")


def language_report(spark: SparkSession, location: str) -> DataFrame:
    """The predicted language of every document; a quarter of them is held out from learning."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    docs = docs.select("doc_id", "text", "lang", held_out.alias("held_out"))
    profiles = learn_profiles(docs.where("not held_out"))
    return with_language(docs, profiles).select("doc_id", "held_out", "lang_pred", "score")
