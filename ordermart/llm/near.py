"""Near-duplicate documents: an exact Jaccard join on word shingles."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.llm.components import components
from ordermart.llm.seen import SeenFilters, seen_filters
from ordermart.llm.shared import stored
from ordermart.llm.words import all_shingle_sets, combine, mix

_OFTEN = 32
_GROUP = 16
_PARITY_BITS = 1024
_APART = " + ".join(f"bit_count(parity[{k}] ^ other_parity[{k}])" for k in range(_PARITY_BITS // 64))


def prefix_signatures(own: np.ndarray, filters: SeenFilters, percent: int) -> tuple[int, np.ndarray]:
    """How many shingles no other document has, and what a similar document must share one of.

    A document of n shingles has no partner once n - ceil(t n) + 1 of them are known to be missing there.
    Shingles are taken in one order for all documents: unseen elsewhere (missing by themselves), rare, then
    frequent.  A rare one is a signature of its own.  Frequent ones are dealt into groups, and each two of a
    group make one: without a common pair, all but one of the group are missing, so the prefix is extended
    by one for each group.  The number of groups follows the size class; similar sizes lie in the same class
    or the next, so each document gives the pairs for two classes.  At 100 percent only equal sets are
    similar, and those are compared as one document anyway.
    """
    need = len(own) - (percent * len(own) + 99) // 100 + 1
    seen = filters.passes(own, 0)
    alone = len(own) - int(np.count_nonzero(seen))
    need -= alone
    if need <= 0 or len(own) < 2 or percent == 100:
        return alone, own[:0]
    seen = own[seen]
    often = filters.passes(seen, 1)
    rare = seen[~often][:need]
    found, need = [rare], need - len(rare)
    if need > 0:
        frequent = seen[often]
        step = math.log(100 / percent)
        size_class = int(math.log(len(own)) / step)
        for k in (size_class, size_class + 1):
            groups = max(1, int(math.exp(k * step)) // _GROUP) if k else 1
            group = (mix(frequent) % np.uint64(groups)).astype(np.int64)
            first = np.zeros(len(group), bool)
            first[np.unique(group, return_index=True)[1]] = True
            taken = int(np.searchsorted(np.cumsum(~first), need)) + 1
            order = np.argsort(group[:taken], kind="stable")
            dealt, group = frequent[:taken][order], group[:taken][order]
            apart = 1
            while apart < taken and (same := group[apart:] == group[:-apart]).any():
                found.append(mix(mix(dealt[:-apart][same]) + dealt[apart:][same] * np.uint64(2 * k + 3)))
                apart += 1
    return alone, np.concatenate(found)


def parity(own: np.ndarray) -> np.ndarray:
    """For each of ``_PARITY_BITS`` hash values, whether an odd number of the shingles has it, packed."""
    odd = np.bincount((own % np.uint64(_PARITY_BITS)).astype(np.int64), minlength=_PARITY_BITS) & 1
    return np.packbits(odd.astype(bool), bitorder="little").view(np.int64)


def _overlaps(pairs: DataFrame, texts: DataFrame, shingle_words: int) -> DataFrame:
    """(a, b, shared, total) for pairs (a, b): the sizes of intersection and union of their shingle sets.

    Packed texts of all b come to the text of their a, streamed through one task; many b of one a are dealt to
    several tasks.
    """
    tasks = F.ceil(F.col("n") / 512).cast("int")
    counts = pairs.groupBy("a").agg(F.count("*").alias("n"))
    dealt = pairs.join(counts, "a").select("a", "b", F.pmod(F.xxhash64("b"), tasks).cast("int").alias("task"))
    heads = counts.select("a", F.explode(F.sequence(F.lit(0), tasks - 1)).alias("task")).join(texts, F.col("a") == F.col("node"))
    members = dealt.join(texts, F.col("b") == F.col("node"))
    both = heads.select("a", "task", F.lit(None).cast(pairs.schema["b"].dataType).alias("b"), "text").unionByName(members.select("a", "task", "b", "text"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head = None
        for batch in batches:
            rows, shared, total = [], [], []
            is_head = batch.column(2).is_null().to_pylist()
            unpacked = pa.array([zlib.decompress(text) for text in batch.column(3).to_pylist()], pa.large_binary())
            for row, own in enumerate(all_shingle_sets(unpacked, shingle_words)):
                if is_head[row]:
                    head = own
                    continue
                at = np.searchsorted(head, own)
                common = int(np.count_nonzero(head[np.minimum(at, len(head) - 1)] == own))
                rows.append(row)
                shared.append(common)
                total.append(len(head) + len(own) - common)
            rows = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), batch.column(2).take(rows), pa.array(shared, pa.int64()), pa.array(total, pa.int64())], ["a", "b", "shared", "total"])

    schema = T.StructType([pairs.schema["a"], pairs.schema["b"], T.StructField("shared", T.LongType()), T.StructField("total", T.LongType())])
    return both.repartition("a", "task").sortWithinPartitions("a", "task", F.col("b").asc_nulls_first()).mapInArrow(compare, schema)


def _bounded(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pairs (a, b) with ``most``, what the two can share, and ``sizes``, the sum of both set sizes.

    A shingle found in no other document is not shared, and each bit in which the parities differ takes a
    shingle that only one of the two has.
    """
    own = nodes.select(F.col("node").alias("b"), "size", "alone", "parity")
    other = nodes.select(F.col("node").alias("a"), F.col("size").alias("other_size"), F.col("alone").alias("other_alone"), F.col("parity").alias("other_parity"))
    most = F.expr(f"least(size - alone, other_size - other_alone, (size + other_size - ({_APART})) div 2)")
    return pairs.join(own, "b").join(other, "a").select("a", "b", most.alias("most"), F.expr("size + other_size").alias("sizes"))


def _links(nodes: DataFrame, texts: DataFrame, percent: int, shingle_words: int) -> DataFrame:
    """Links (a, b) that connect all nodes that similar pairs connect; ``texts`` has their packed texts.

    Documents that share a signature are compared with one of them, the leader: the one with the fewest
    shingles of its own, which copies with edits gather around.  Jaccard distance obeys the triangle
    inequality, so a document far from the leader has no link to those linked with it, and one linked with
    it needs no further link to them.  Only documents not linked to a leader meet each other.  Texts are moved
    only for pairs whose counts and parities leave a link possible.
    """
    near = max(0, 2 * percent - 100)
    # Shingles found in no other document bound what two can share.
    common = "least(size - alone, other_size - other_alone)"
    may_link = f"100 * {common} >= {percent} * (size + other_size - {common})"
    few_apart = f"{100 + percent} * ({_APART}) <= {100 - percent} * (size + other_size)"
    may_be = f"100 * least(size, other_size) >= {near} * greatest(size, other_size)"
    order = F.col("alone") * F.lit(1 << 40) + F.pmod(F.xxhash64("node"), F.lit(1 << 40))
    rows = nodes.select(F.explode("signatures").alias("signature"), "node", "size", "alone")
    verified, ruled_out = [], []
    for leaders in (1, 8):
        part = [F.pmod(F.xxhash64("node", "signature"), F.lit(leaders)).alias("part")] if leaders > 1 else []
        heads = rows.groupBy("signature", *part).agg(F.min_by("node", order).alias("a"), F.min_by("size", order).alias("other_size"), F.count("*").alias("n"))
        if leaders == 1:
            met = rows.join(heads.where("n > 1").drop("n"), "signature").where("node <> a")
        else:
            met = rows.join(heads.drop("part", "n"), "signature")
        met = stored(met, "met")
        pairs = met.where("node <> a").where(may_be).select("a", F.col("node").alias("b")).distinct()
        pairs = stored(_bounded(pairs, nodes).where(f"100 * most >= {near} * (sizes - most)"), "pairs")
        possible = f"100 * most >= {percent} * (sizes - most)"
        done = stored(_overlaps(pairs.where(possible).select("a", "b"), texts, shingle_words), "overlaps")
        verified.append(done)
        ruled_out.append(pairs.where(f"not {possible}").select("a", "b", F.lit(0).cast("long").alias("least"), "most"))
        linked = done.where(f"100 * shared >= {percent} * total").select("a", F.col("b").alias("node"), F.lit(True).alias("linked"))
        rest = met.join(linked, ["a", "node"], "left").withColumn("settled", F.coalesce("linked", F.col("node") == F.col("a")))
        if leaders > 1:
            # Each document met several leaders; one link settles it.
            rest = rest.groupBy("signature", "node").agg(F.first("size").alias("size"), F.first("alone").alias("alone"), F.max("settled").alias("settled"))
        rows = stored(rest.where("not settled").select("signature", "node", "size", "alone"), "rest")
    several = rows.groupBy("signature").count().where("count > 1").select("signature")
    rows = stored(rows.join(several, "signature").join(nodes.select("node", "parity"), "node"), "rest")
    other = rows.select("signature", F.col("node").alias("a"), F.col("size").alias("other_size"), F.col("alone").alias("other_alone"), F.col("parity").alias("other_parity"))
    pairs = rows.join(other, "signature").where("a < node").where(may_link).where(few_apart)
    pairs = stored(pairs.select("a", F.col("node").alias("b")).distinct(), "pairs")
    verified.append(stored(_overlaps(pairs, texts, shingle_words), "overlaps"))

    led = verified[0].unionByName(verified[1])
    is_link = f"100 * shared >= {percent} * total"
    links = led.unionByName(verified[2]).where(is_link)
    # A document near a leader, but in another component, may still have a link to one linked with that leader.
    groups = stored(components(links.select("a", "b")), "groups")

    def grouped(df: DataFrame, node: str, name: str) -> DataFrame:
        return df.join(groups.toDF(node, name), node, "left").withColumn(name, F.coalesce(name, node))

    missed = led.where(f"not {is_link} and 100 * shared >= {near} * total").select("a", "b", F.col("shared").alias("least"), F.col("shared").alias("most"))
    missed = missed.unionByName(ruled_out[0]).unionByName(ruled_out[1])
    missed = stored(grouped(grouped(missed, "a", "group_a"), "b", "group_b").where("group_a <> group_b").select(F.col("a").alias("leader"), "b", "least", "most"), "missed")
    around = led.where(is_link).select(F.col("a").alias("leader"), F.col("b").alias("a"), F.col("shared").alias("other_shared"))
    around = around.join(missed.select("leader").distinct(), "leader", "left_semi")
    around = around.join(nodes.select(F.col("node").alias("a"), F.col("size").alias("other_size"), F.col("alone").alias("other_alone"), F.col("parity").alias("other_parity")), "a")
    missed = missed.join(nodes.select(F.col("node").alias("b"), "size", "alone", "parity"), "b")
    # What the two share lies in what both share with the leader, or outside it and not in one of them alone.
    outside = "other_size - other_shared - other_alone"
    common = f"least(size - alone, most + {outside}, other_shared + {outside}, other_shared + size - alone - least)"
    may_link_here = f"100 * {common} >= {percent} * (size + other_size - {common})"
    pairs = missed.join(around, "leader").where(may_link_here).where(few_apart).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    more = _overlaps(stored(pairs, "pairs"), texts, shingle_words).where(is_link)
    return links.select("a", "b").unionByName(more.select("a", "b"))


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    percent: int = 75,
    shingle_words: int = 5,
    log2_slots: int = 28,
) -> DataFrame:
    """(id, n_shingles, component_id) of each document, joining all pairs with a Jaccard similarity of ``percent`` or more.

    A document's set holds its distinct windows of ``shingle_words`` words, A-Z in lower case; a shorter one is
    a single window; null and empty texts have none and are alone.  Copies with equal sets are compared once.
    A component is named by its smallest id.  Rows without an id are left out; rows that share an id are one
    document only if their texts are equal.

    Two filters of ``2 ** log2_slots`` bits tell unseen, rare and frequent shingles apart; when fuller, more
    signatures are shuffled, with the same result.
    """
    if not 50 < percent <= 100:
        raise ValueError("percent must be over 50 and at most 100")
    spark = docs.sparkSession
    docs = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("node"), F.col(text_col).alias("text"))

    def counted(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        yield from all_shingle_sets(batch.column(0), shingle_words)

    filters = spark.sparkContext.broadcast(seen_filters(docs.select("text"), counted, (2, _OFTEN), log2_slots, 1))
    shape = T.StructType().add("size", "long").add("set_a", "long").add("set_b", "long").add("alone", "long").add("signatures", T.ArrayType(T.LongType())).add("parity", T.ArrayType(T.LongType())).add("text", "binary")

    @F.arrow_udf(returnType=shape)
    def described(texts: pa.Array) -> pa.Array:
        size, digests, alone, found, parities, packed = [], [], [], [], [], []
        for text, own in zip(texts, all_shingle_sets(texts, shingle_words), strict=True):
            n, signatures = prefix_signatures(own, filters.value, percent)
            size.append(len(own))
            digests.append((int(own.sum(dtype=np.uint64)), int(mix(own).sum(dtype=np.uint64))))
            alone.append(n)
            found.append(signatures)
            parities.append(parity(own) if len(signatures) else None)
            packed.append(zlib.compress(text.as_py().encode(), 1) if len(signatures) else None)
        ends = np.zeros(len(found) + 1, np.int32)
        np.cumsum([len(x) for x in found], out=ends[1:])
        values = np.concatenate(found).view(np.int64) if found else np.zeros(0, np.int64)
        digest = np.array(digests, np.uint64).reshape(-1, 2).view(np.int64)
        columns = [pa.array(size, pa.int64()), pa.array(digest[:, 0]), pa.array(digest[:, 1]), pa.array(alone, pa.int64()), pa.ListArray.from_arrays(pa.array(ends), pa.array(values)), pa.array(parities, pa.list_(pa.int64())), pa.array(packed, pa.binary())]
        return pa.StructArray.from_arrays(columns, shape.names)

    every = stored(docs.select("node", described("text").alias("own")).select("node", "own.*"), "shingles")
    same = ["size", "set_a", "set_b"]
    classes = stored(every.where("size > 0").groupBy(*same).agg(F.min("node").alias("first")), "classes")
    nodes = every.where("size(signatures) > 0").join(classes, same).where("node = first").select("node", "size", "alone", "signatures", "parity")
    # Each comparison joins the texts by node: dealt out once, they stay where they are.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = every.where("text is not null").select("node", "text").repartition(tasks, "node").persist(StorageLevel.DISK_ONLY)
    try:
        texts.count()
        found = components(_links(stored(nodes, "nodes"), texts, percent, shingle_words))
    finally:
        texts.unpersist()
    named = every.select("node", *same).join(classes, same, "left").join(found.toDF("first", "component"), "first", "left")
    return named.select(F.col("node").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("component", "first", "node").alias("component_id"))


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with the smallest id of each group of near duplicates; of equal rows, one stays.  Rows without an id stay."""
    found = near_duplicates(docs, id_col, text_col, **options)
    first = found.where(F.col(id_col) == F.col("component_id")).select(id_col).distinct()
    known = docs.join(first, id_col, "left_semi").dropDuplicates([id_col, text_col])
    return known.unionByName(docs.where(F.col(id_col).isNull()))


def near_duplicate_report(spark: SparkSession, location: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicates(spark.read.parquet(f"{location}/documents.parquet"))
