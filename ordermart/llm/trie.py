"""The prefix trie of conversations: who shares which opening turns, and what sharing them would save.

Each distinct sequence of opening turns is a node.  Spark's ROLLUP over columns that hold the first, second, ...
turn of a conversation aggregates all prefixes at once.  A conversation with more turns than columns goes on in
further rows, keyed by the node that the row before ended in, so its length costs rows and not passes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.llm.shared import stored

WIDTH = 8
ID_BYTES = 16
ROOT = bytes(ID_BYTES)
ENDS_BUCKET = 1024


def _turn_ids(role: Column, text: Column) -> Column:
    """What a turn says in 16 bytes, followed by the length of its text in 8."""
    said = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    return F.unhex(F.concat(F.substring(F.sha2(said, 256), 1, 2 * ID_BYTES), F.lpad(F.hex(F.length(text).cast("long")), 16, "0")))


def _child(node: Column, turn: Column) -> Column:
    return F.unhex(F.substring(F.sha2(F.concat(node, turn), 256), 1, 2 * ID_BYTES))


def _paths(turns: DataFrame) -> DataFrame:
    """Each conversation in rows of ``WIDTH`` turns: conv_id, block, node (where the row starts), t1..t8, last.

    ``last`` is the node in which the conversation ends, null in all rows but its last one.  A task reads a
    conversation's turn ids in order and keeps one row of them, whatever its length.
    """
    names = [f"t{k + 1}" for k in range(WIDTH)]
    schema = T.StructType([T.StructField("conv_id", turns.schema["conv_id"].dataType), T.StructField("block", T.LongType()), *[T.StructField(n, T.BinaryType()) for n in ("node", *names, "last")]])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, block, start, node, held, done = None, 0, ROOT, ROOT, [], []
        for batch in batches:
            kind = batch.column(0).type
            for conv, turn in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), strict=True):
                if conv != key:
                    if key is not None:
                        done.append((key, block, start, *held, *[None] * (WIDTH - len(held)), node))
                    key, block, start, node, held = conv, 0, ROOT, ROOT, []
                if turn is None:  # a row that only says that the conversation exists
                    continue
                if len(held) == WIDTH:
                    done.append((key, block, start, *held, None))
                    block, start, held = block + 1, node, []
                held.append(turn)
                node = hashlib.sha256(node + turn).digest()[:ID_BYTES]
            if len(done) >= 1000:
                yield table(done, kind)
                done = []
        if key is not None:
            done.append((key, block, start, *held, *[None] * (WIDTH - len(held)), node))
            yield table(done, kind)

    def table(done: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        kinds = [kind, pa.int64(), *[pa.binary()] * (WIDTH + 2)]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done, strict=True), kinds, strict=True)], schema.names)

    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "said").mapInArrow(rows, schema)


def _rolled_up(paths: DataFrame, *values: Column) -> DataFrame:
    """``values`` aggregated over the conversations under every node: node, parent, depth, chars (of its turn), values."""
    columns = [f"t{k + 1}" for k in range(WIDTH)]
    # Each column that a row of the ROLLUP leaves out sets one bit; without any turn, the row is for the start itself.
    level = F.lit(WIDTH) - F.bit_count(F.grouping_id())
    rows = paths.withColumnRenamed("node", "start").rollup("start", *columns).agg(level.alias("level"), F.min("block").alias("block"), *values)
    rows = rows.withColumn("turns", F.array(*columns)).withColumn("turn", F.get("turns", F.col("level") - 1))
    # Past the end of a conversation there is no turn; later blocks start at nodes that the block before has counted.
    rows = rows.where("turn is not null or level = 0 and block = 0")
    parent = F.when(F.col("level") > 0, F.aggregate(F.slice("turns", 1, F.greatest(F.col("level") - 1, F.lit(0))), F.col("start"), _child))
    rows = rows.withColumn("parent", parent)
    chars = F.conv(F.hex(F.substring("turn", ID_BYTES + 1, 8)), 16, 10).cast("long")
    return rows.select(
        F.coalesce(_child(F.col("parent"), F.col("turn")), "start").alias("node"),
        "parent",
        (F.col("block") * WIDTH + F.col("level")).alias("depth"),
        F.coalesce(chars, F.lit(0)).alias("chars"),
        *rows.columns[len(columns) + 3 : -3],
    )


def _ends(paths: DataFrame) -> DataFrame:
    """(node, ends_sha256): a digest of the ids of the conversations that end in a node, in ascending order.

    Ids travel in strings of up to 1,024, so that a node with very many of them is digested in few, long steps.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for key, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), strict=True):
                if key == node:
                    digest.update(b",")
                else:
                    if node is not None:
                        done.append((node, digest.hexdigest()))
                    node, digest = key, hashlib.sha256()
                digest.update(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())], ["node", "ends_sha256"])
        if node is not None:
            yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])

    ended = paths.where("last is not null").groupBy(F.col("last").alias("end"), F.floor(F.col("conv_id") / ENDS_BUCKET).alias("bucket"))
    ids = ended.agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return ids.repartition("end").sortWithinPartitions("end", "bucket").mapInArrow(digests, "node binary, ends_sha256 string")


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One row for each distinct sequence of opening turns (role and text), the empty one included.

    ``conv_id`` is the smallest conversation that opens so and ``depth`` the number of turns; both together are
    unique.  ``parent_conv_id`` is that of the node one turn shorter.  ``n_convs`` conversations open so,
    ``n_children`` turns follow, ``n_leaves`` different whole conversations lie below that nothing continues.
    ``saved_tokens`` counts the characters that the node and all below it would save if each turn were kept
    once.  ``ends_sha256`` digests the ids of the conversations that end here, ascending and joined by commas.

    Turns go by number, null first, then by a digest of what they say.  Null roles and texts are empty, repeated
    rows are repeated turns, and rows without an id belong to no conversation and are left out.  Ids are whole
    numbers.  ``conversations`` may name further ids: those without turns belong to the root.  Without any
    conversation there is no node.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    said = turns.select(F.col(id_col).alias("conv_id"), F.col(turn_col).alias("turn"), _turn_ids(role, text).alias("said"))
    if conversations is not None:
        said = said.unionByName(conversations.select(F.col(id_col).alias("conv_id")), allowMissingColumns=True)
    paths = stored(_paths(said.where("conv_id is not null")), "conversation-paths")
    nodes = stored(_rolled_up(paths, F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")), "conversation-nodes")

    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    # The smallest conversation under a node is also the smallest under all further nodes on its own path.  So each node
    # counts for one conversation, and what lies below a node is what its conversations count, less what is above it.
    saved = (F.col("n_convs") - 1) * F.col("chars")
    own = nodes.groupBy("conv_id").agg(F.sum(saved).alias("saved"), F.count_if(F.col("n_children") == 0).alias("leaves"))
    below = _rolled_up(paths.join(own, "conv_id"), F.sum("saved").alias("saved"), F.sum("leaves").alias("n_leaves")).select("node", "saved", "n_leaves")
    above = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.withColumn("above", F.coalesce(F.sum(saved).over(above), F.lit(0))).join(below, "node").join(_ends(paths), "node", "left").join(parents, "parent", "left")
    return found.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        (F.col("saved") - F.col("above")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
