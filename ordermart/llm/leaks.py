"""Find benchmark passages in documents, also when they are cut up and reordered."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.llm.words import Words, chunks, combine, text_bytes


class TestItems:
    """The word windows of a block of benchmark items, sorted by hash."""

    __test__ = False

    def __init__(self, texts: list[str], min_match: int):
        windows, items, places, self.words = [np.zeros(0, np.uint64)], [], [], []
        for item, text in enumerate(texts):
            data = np.frombuffer(text.encode(), np.uint8)
            own = Words(data, np.array([0, len(data)]), alphanumeric=True).hashes(lower=True)
            self.words.append(len(own))
            windows.append(combine(own, min_match))
            items.append(np.full(len(windows[-1]), item))
            places.append(np.arange(len(windows[-1])))
        hashes = np.concatenate(windows)
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.item = np.concatenate([*items, np.zeros(0, int)])[order].astype(np.int64)
        self.place = np.concatenate([*places, np.zeros(0, int)])[order].astype(np.int64)


def covered_words(seeds: list[tuple[int, int]], min_match: int, item_words: int) -> int:
    """Greedy string tiling: how many words of an item the longest non-overlapping matches cover.

    ``seeds`` are (place in the document, place in the item) of equal windows of ``min_match`` words.  Seeds
    in a row on one diagonal are one match.  The longest match is marked first; what is left of the others
    outside marked words stays in play while it has ``min_match`` words.
    """
    matches, last = [], None
    for diagonal, place in sorted((d - i, i) for d, i in seeds):
        if last is not None and last == (diagonal, place - 1):
            matches[-1][0] -= 1
        else:
            matches.append([-min_match, place, place + diagonal])
        last = (diagonal, place)
    heapq.heapify(matches)
    in_item, in_doc = np.zeros(item_words, bool), set()
    while matches:
        length, item, doc = heapq.heappop(matches)
        free = [not in_item[item + k] and doc + k not in in_doc for k in range(-length)]
        if all(free):
            in_item[item : item - length] = True
            in_doc.update(range(doc, doc - length))
            continue
        start = 0
        for k, is_free in enumerate([*free, False]):
            if not is_free:
                if k - start >= min_match:
                    heapq.heappush(matches, [start - k, item + start, doc + start])
                start = k + 1
    return int(np.count_nonzero(in_item))


def leaked_items(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    min_match: int = 5,
    min_coverage: float = 0.5,
    block_chars: int = 20_000_000,
) -> DataFrame:
    """(id, item id, item_words, covered_words) where a document covers ``min_coverage`` of an item's words.

    Words are runs of letters and digits, A-Z in lower case; matches have at least ``min_match`` words, so
    items with fewer words are never found.  Windows of a document that also occur in an item are the seeds;
    :func:`covered_words` tiles the item with them in any order.  Each task compares its documents with a
    broadcast block of the benchmark, of about ``block_chars`` characters; a larger benchmark takes several
    passes.  Null and empty texts, and rows without an id, match nothing; repeated rows give one result.
    """
    spark = docs.sparkSession
    docs = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    benchmark = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).where("item is not null and text is not null").distinct()
    chars = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // block_chars
    schema = T.StructType([T.StructField(id_col, docs.schema["id"].dataType), T.StructField("place", T.IntegerType()), T.StructField("item_words", T.LongType()), T.StructField("covered_words", T.LongType())])
    found = []
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        items = spark.sparkContext.broadcast(TestItems([row.text for row in rows], min_match))

        def search(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            known = items.value
            for batch in batches:
                result = []
                for row, _, data, offsets in chunks(text_bytes(batch.column(1))) if len(known.hashes) else ():
                    words = Words(data, offsets, alphanumeric=True)
                    windows = combine(words.hashes(lower=True), min_match)
                    left = np.searchsorted(known.hashes, windows)
                    hits = np.flatnonzero(known.hashes[np.minimum(left, len(known.hashes) - 1)] == windows)
                    owner = np.searchsorted(words.first, hits, "right") - 1
                    whole = hits + min_match <= words.first[owner + 1]
                    seeds = defaultdict(list)
                    for at, doc in zip(hits[whole].tolist(), owner[whole].tolist(), strict=True):
                        k = int(left[at])
                        while k < len(known.hashes) and known.hashes[k] == windows[at]:
                            seeds[doc, int(known.item[k])].append((at, int(known.place[k])))
                            k += 1
                    for (doc, item), own in seeds.items():
                        covered = covered_words(own, min_match, known.words[item])
                        if covered >= min_coverage * known.words[item]:
                            result.append((row + doc, item, known.words[item], covered))
                columns = list(zip(*result, strict=True)) or [()] * 4
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(columns[0], pa.int64())), pa.array(columns[1], pa.int32()), pa.array(columns[2], pa.int64()), pa.array(columns[3], pa.int64())], schema.names
                )

        names = spark.createDataFrame([(place, row.item) for place, row in enumerate(rows)], T.StructType([T.StructField("place", T.IntegerType()), T.StructField(item_col, benchmark.schema["item"].dataType)]))
        found.append(docs.mapInArrow(search, schema).join(F.broadcast(names), "place").select(id_col, item_col, "item_words", "covered_words"))
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result.distinct()


def without_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` without those that hold an item of ``benchmark``."""
    return docs.join(leaked_items(docs, benchmark, id_col, **options).select(id_col).distinct(), id_col, "left_anti")


def leak_report(spark: SparkSession, location: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it is covered."""
    docs, benchmark = (spark.read.parquet(f"{location}/{name}.parquet") for name in ("documents", "benchmark"))
    return leaked_items(docs, benchmark)
