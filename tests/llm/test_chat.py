"""Formatted conversations read back as they were."""

from __future__ import annotations

import hashlib

from ordermart.llm.chat import conversation_digests, format_conversations


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_round_trip_within_budget(spark):
    # Made-up turns that hold the template's control strings; one conversation is long.
    said = "\\### assistant: </turn> ok: ### \\"
    turns = [(1, k, "system" if k == 0 else ("assistant", "user")[k % 2], f"{k} {said * (k % 7)}") for k in range(3000)]
    turns += [(2, 0, "user", None), (2, 1, "assistant", ""), (2, 1, "assistant", ""), (3, None, None, "no role"), (None, 0, "assistant", "no id")]
    windows = format_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"), 256, 64)
    got = {r.conv_id: tuple(r)[1:5] for r in conversation_digests(windows).collect()}
    for conv in (1, 2, 3, None):
        own = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        loss = "".join(t for r, t in own if r == "assistant")
        assert got[conv] == (len(own), digest("".join(f"{r}\n{t}\n" for r, t in own)), len(loss), digest(loss))
    long = windows.where("conv_id = 1").collect()
    assert max(r.n_tokens for r in long) <= 256 and len({r.segment for r in long}) > 1
    assert all(r.text.startswith("### system: 0 ") for r in long)
    assert conversation_digests(format_conversations(spark.createDataFrame([], "conv_id long, turn int, role string, text string"))).count() == 0
