"""Format conversations for training in windows of a token budget, with a loss mask, and read them back."""

from __future__ import annotations

import hashlib
import os
import re
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

OPEN, CLOSE = "### ", "</turn>"
SEGMENT_BUDGETS = 64
_CONTROL = re.compile(r"\\|###|</turn>|:")
_ESCAPED = re.compile(r"\\(\\|###|</turn>|:)")
_TURN = re.compile(r"### ((?:[^\\:]|\\\\|\\###|\\</turn>|\\:)*+): ((?:[^\\<]|\\\\|\\###|\\</turn>|\\:|<(?!/turn>))*+)</turn>\n")


def escape(text: str) -> str:
    """Mark control strings inside a text with a backslash, so that none of them reads as part of the template."""
    return _CONTROL.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def format_turn(role: str, text: str) -> str:
    return f"{OPEN}{escape(role)}: {escape(text)}{CLOSE}\n"


def read_turns(formatted: str) -> list[tuple[str, str, int, int]]:
    """(role, text, start and end of the escaped text) of each turn of a window."""
    return [(unescape(m[1]), unescape(m[2]), *m.span(2)) for m in _TURN.finditer(formatted)]


WINDOW_FIELDS = [
    T.StructField("segment", T.LongType()),
    T.StructField("window", T.IntegerType()),
    T.StructField("text", T.StringType()),
    T.StructField("n_tokens", T.LongType()),
    T.StructField("n_repeated", T.IntegerType()),
    T.StructField("loss", T.ArrayType(T.StructType().add("start", "integer").add("end", "integer"))),
]


def format_conversations(
    turns: DataFrame,
    budget: int = 1024,
    history: int = 256,
    tokenizer: str | None = None,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    target: str = "assistant",
    system: str = "system",
) -> DataFrame:
    """(id, segment, window, text, n_tokens, n_repeated, loss): conversations in windows of ``budget`` tokens.

    Prefix sums of the turns' tokens choose the spans, which break between turns.  Each window after the first
    repeats the system turn and up to ``history`` tokens of the turns before it; ``n_repeated`` counts those
    turns.  ``loss`` holds the places of the texts of ``target`` turns that are new in the window.  A turn over
    the budget gets a window of its own beside the system turn.  ``tokenizer`` is a tokenizer file, by default
    byte_bpe_50k.json in the folder TOKENIZER_DIR.

    Turns go by number, null first, then by role and text.  Null roles and texts are empty; rows without an
    id are one conversation; repeated rows are repeated turns.  A long conversation is dealt out in segments of
    64 budgets, so no task holds more than that and one turn.
    """
    spark = turns.sparkSession
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())
    loaded: list = []

    @F.arrow_udf(returnType=T.LongType())
    def tokens(roles: pa.Array, texts: pa.Array) -> pa.Array:
        from tokenizers import Tokenizer

        if not loaded:
            loaded.append(Tokenizer.from_str(vocabulary.value))
            loaded[0].encode_special_tokens = True
        formatted = [format_turn(r, t) for r, t in zip(roles.to_pylist(), texts.to_pylist(), strict=True)]
        return pa.array([len(x.ids) for x in loaded[0].encode_batch(formatted, add_special_tokens=False)], pa.int64())

    empty = F.lit("")
    rows = turns.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), F.coalesce(role_col, empty).alias("role"), F.coalesce(text_col, empty).alias("text"))
    rows = rows.withColumn("tokens", tokens("role", "text")).withColumn("block", F.floor(F.col("turn") / 1024))
    blocks = rows.groupBy(F.col("id").alias("_id"), F.col("block").alias("_block")).agg(F.sum("tokens").alias("n"))
    earlier = Window.partitionBy("_id").orderBy("_block")
    blocks = blocks.withColumn("before_block", F.sum("n").over(earlier) - F.col("n")).withColumn("total", F.sum("n").over(Window.partitionBy("_id")))
    own = Window.partitionBy("id", "block").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.join(blocks.drop("n"), F.col("id").eqNullSafe(F.col("_id")) & F.col("block").eqNullSafe(F.col("_block")))
    rows = rows.withColumn("end", F.col("before_block") + F.sum("tokens").over(own)).withColumn("begin", F.col("end") - F.col("tokens"))
    size = SEGMENT_BUDGETS * budget
    segment = F.floor(F.col("begin") / size)
    # The system turn is context for all later segments, other turns for those that may repeat them.
    last = F.greatest(segment, F.floor(F.when(F.col("role") == system, F.col("total")).otherwise(F.col("end") + history) / size))
    rows = rows.select("id", "begin", "turn", "role", "text", "tokens", segment.alias("home"), F.explode(F.sequence(segment, last)).alias("segment"))
    dealt = rows.select("id", "segment", "begin", "tokens", "role", "text", (F.col("segment") > F.col("home")).alias("context"), "turn")
    schema = T.StructType([T.StructField(id_col, turns.schema[id_col].dataType), *WINDOW_FIELDS])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, prompt, shown, past, fresh, number = None, None, False, deque(), [], 0

        def window() -> tuple:
            """The next span of new turns, as many as the budget allows."""
            nonlocal number, shown
            again = [prompt] if shown else []
            room = budget - sum(t[1] for t in again)
            repeated = deque()
            left = min(history, room - fresh[0][1])
            for turn in reversed(past):
                if turn[1] > left:
                    break
                left -= turn[1]
                if turn is not prompt:
                    repeated.appendleft(turn)
            sums = np.cumsum([t[1] for t in fresh])
            taken = max(1, int(np.searchsorted(sums, room - sum(t[1] for t in repeated), "right")))
            new = fresh[:taken]
            del fresh[:taken]
            again = [*again, *repeated]
            text, loss = "", []
            for k, ((role, content), _) in enumerate([*again, *new]):
                if k >= len(again) and role == target:
                    at = len(text) + len(OPEN) + len(escape(role)) + 2
                    loss.append({"start": at, "end": at + len(escape(content))})
                text += format_turn(role, content)
            shown = shown or any(turn is prompt for turn in new)
            past.extend(new)
            while len(past) > 1 and sum(t[1] for t in past) - past[0][1] >= history:
                past.popleft()
            number += 1
            return (*key, number - 1, text, sum(t[1] for t in [*again, *new]), len(again), loss)

        def result(done: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*done, strict=True)) or [()] * len(schema)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], schema.names)

        loss_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        types = [None, pa.int64(), pa.int32(), pa.string(), pa.int64(), pa.int32(), loss_type]
        for batch in batches:
            types[0], done = batch.column(0).type, []
            for id_, segment, _, n, role, text, context, _ in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (id_, segment) != key:
                    while fresh:
                        done.append(window())
                    key, prompt, shown, number = (id_, segment), None, False, 0
                    past.clear()
                turn = ((role, text), n)
                if prompt is None and role == system:
                    prompt, shown = turn, context
                if context:
                    past.append(turn)
                    continue
                fresh.append(turn)
                while len(fresh) > 1 and sum(t[1] for t in fresh) > 2 * budget:
                    done.append(window())
            yield result(done)
        done = []
        while fresh:
            done.append(window())
        if done:
            yield result(done)

    order = ["id", "segment", "begin", "turn", "role", "text"]
    return dealt.repartition("id", "segment").sortWithinPartitions(*order).mapInArrow(packed, schema)


def conversation_digests(windows: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """What the windows of each conversation say, read back from their text: turns, texts under the loss mask, length."""
    schema = T.StructType(
        [windows.schema[id_col], T.StructField("n_turns", T.LongType()), T.StructField("turns_sha256", T.StringType()), T.StructField("loss_chars", T.LongType()), T.StructField("loss_sha256", T.StringType()), T.StructField("formatted_chars", T.LongType())]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        started, key, state, kind = False, None, None, None

        def result() -> pa.RecordBatch:
            n, turns, chars, loss, total = state
            return pa.RecordBatch.from_arrays([pa.array([key], kind), pa.array([n]), pa.array([turns.hexdigest()]), pa.array([chars]), pa.array([loss.hexdigest()]), pa.array([total])], schema.names)

        for batch in batches:
            kind = batch.column(0).type
            for id_, text, repeated, loss in zip(*(batch.column(k).to_pylist() for k in (0, 3, 4, 5)), strict=True):
                if not started or id_ != key:
                    if started:
                        yield result()
                    started, key, state = True, id_, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, content, _, _ in read_turns(text)[repeated:]:
                    state[0] += 1
                    state[1].update(f"{role}\n{content}\n".encode())
                for span in loss:
                    content = unescape(text[span["start"] : span["end"]])
                    state[2] += len(content)
                    state[3].update(content.encode())
                state[4] += len(text)
        if started:
            yield result()

    rows = windows.select(id_col, "segment", "window", "text", "n_repeated", "loss")
    return rows.repartition(id_col).sortWithinPartitions(id_col, "segment", "window").mapInArrow(read, schema)
