"""Operators on documents against brute-force versions."""

from __future__ import annotations

import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ordermart.llm import language, leaks, lines, mixing, near, passages, private, quality, scoring

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SPACES = " \t\n\v\f\r"


def lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def test_line_dedup(docs, rows, no_docs):
    holders = defaultdict(set)
    for doc, text, *_ in rows:
        for line in (text or "").split("\n"):
            if doc is not None and len(line.strip(SPACES)) >= 40:
                holders[lower(line.strip(SPACES))].add(doc)

    def stays(doc, line):
        own = holders.get(lower(line.strip(SPACES)), ())
        return doc is None or len(own) < 5 or max(own) == doc

    want = Counter()
    for doc, text, *_ in rows:
        kept = [x for x in (text or "").split("\n") if stays(doc, x)]
        n = (text or "").count("\n") + 1
        want[doc, None if text is None else "\n".join(kept), n, n - len(kept)] += 1
    got = lines.dedup_lines(docs.withColumn("n_lines", F.lit("clash")))
    assert Counter(tuple(r) for r in got.select("doc_id", "text", "n_lines", "n_dropped").collect()) == want
    assert sum(k[3] for k in want) > 0
    assert lines.dedup_lines(no_docs).count() == 0


def test_passage_dedup(docs, rows, no_docs):
    size = 35
    split = [WORD.findall(text or "") for _, text, *_ in rows]
    count = Counter(tuple(w[k : k + size]) for w in split for k in range(len(w) - size + 1))
    want = Counter()
    for (doc, *_), own in zip(rows, split, strict=True):
        gone = set()
        for k in range(len(own) - size + 1):
            if count[tuple(own[k : k + size])] > 1:
                gone.update(range(k, k + size))
        want[doc, " ".join(w for k, w in enumerate(own) if k not in gone), len(own), len(gone)] += 1
    got = passages.dedup_passages(docs).select("doc_id", "text", "n_words", "n_removed").collect()
    assert Counter((r[0], " ".join(WORD.findall(r[1] or "")), r[2], r[3]) for r in got) == want
    assert passages.dedup_passages(no_docs).count() == 0


@pytest.mark.parametrize(("log2_slots", "percent"), [(17, 75), (28, 75), (28, 100)])
def test_near_duplicates(docs, rows, no_docs, log2_slots, percent):
    """Full filters (few slots) change what is compared, not the result."""
    sets = {}
    for doc, text, *_ in rows:
        own = WORD.findall(lower(text or ""))
        if doc is not None:
            sets[doc] = {tuple(own[k : k + 5]) for k in range(max(1, len(own) - 4))} if own else set()
    group = {doc: doc for doc in sets}
    for _ in range(4):
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = near.near_duplicates(docs, percent=percent, log2_slots=log2_slots).distinct().collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {d: (len(sets[d]), group[d]) for d in sets}
    assert len(got) == len(sets)
    if percent == 100:
        assert near.near_duplicates(no_docs, percent=percent).count() == 0


def test_near_duplicates_move_texts_only_where_a_link_is_possible(spark, monkeypatch):
    compared, overlaps = [], near._overlaps
    monkeypatch.setattr(near, "_overlaps", lambda pairs, *rest: compared.extend(pairs.collect()) or overlaps(pairs, *rest))
    # Made-up texts: each two share half of their words or none, but the last repeats the first with one word more.
    blocks = [" ".join(f"w{k}x{word}" for word in range(40)) for k in range(6)]
    texts = [f"{a} {b}" for a in blocks for b in blocks if a < b]
    docs = spark.createDataFrame(list(enumerate([*texts, f"{texts[0]} more"])), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near.near_duplicates(docs, log2_slots=24).collect()}
    assert found == {k: k % len(texts) for k in range(len(texts) + 1)}
    assert {frozenset(pair) for pair in compared} == {frozenset((0, len(texts)))}


def test_leaks_are_found_whole_and_reordered(spark, no_docs):
    # Made-up benchmark item and documents.
    item = "one red fox ran over nine small hills before it slept under an old oak tree"
    parts = item.split()
    texts = [f"so {item.upper()}, they say", " ".join([*parts[8:], "and", *parts[:8]]), " ".join(parts[:6]), "", None, item]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item), (2, "too short"), (3, None)], "item_id long, text string")
    for block_chars in (20_000_000, 20):
        assert {(r.doc_id, r.item_id) for r in leaks.leaked_items(docs, benchmark, block_chars=block_chars).collect()} == {(0, 1), (1, 1), (5, 1)}
    assert leaks.leaked_items(docs, benchmark.limit(0)).count() == leaks.leaked_items(no_docs, benchmark).count() == 0


def test_language_of_held_out_documents(spark, docs, no_docs, sf001):
    found = language.language_report(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id")
    assert found.where("held_out").agg(F.avg(F.expr("int(lang = lang_pred)"))).first()[0] > 0.97
    odd = {r.text: (r.lang_pred, r.score) for r in language.with_language(docs, language.learn_profiles(docs)).collect()}
    assert odd[None] == odd[""] == odd["12 34 -- 56"] == ("und", 0.0)
    assert all(0 <= score <= 1 for _, score in odd.values())
    assert language.with_language(no_docs, language.learn_profiles(no_docs)).count() == 0


def test_unknown_languages_score_low_and_are_dropped(spark, sf001):
    known = spark.read.parquet(f"{sf001}/documents.parquet")
    texts = ["这是一个简短的句子。", "Все люди рождаются свободными и равными в своем достоинстве и правах. " * 20, "Όλοι οι άνθρωποι γεννιούνται ελεύθεροι και ίσοι"]
    foreign = spark.createDataFrame([(-1 - k, text) for k, text in enumerate(texts)], "doc_id long, text string")
    profiles = language.learn_profiles(known)
    assert all(r.score < 0.1 for r in language.with_language(foreign, profiles).collect())
    only = language.Profiles(["en"], [[ord("e"), ord("t")]], 400)
    assert {(r.lang_pred, r.score) for r in language.with_language(foreign, only).collect()} == {("en", 0.0)}
    kept = corpus_pipeline.known_language(spark, known.unionByName(foreign, allowMissingColumns=True), sf001)
    assert kept.where("doc_id < 0").count() == 0
    assert kept.count() > 0.99 * known.where("text rlike '[A-Za-z]'").count()


def test_language_distances(docs, rows):
    """Ranks and out-of-place distances, counted one n-gram at a time."""

    def ranked(texts):
        count = Counter()
        for text in texts:
            letters = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in text.encode())
            grams = [letters[k : k + n] for n in (1, 2, 3) for k in range(len(letters) - n + 1)]
            count.update(g for g in grams if b"  " not in g and g != b" ")
        return sorted(count, key=lambda g: (-count[g], int.from_bytes(g, "big")))[:size]

    size = 40
    labelled = [(lang, text) for _, text, lang, *_ in rows if lang and text is not None]
    profiles = {lang: ranked([t for own, t in labelled if own == lang]) for lang in ("en", "fr")}
    got = language.with_language(docs, language.learn_profiles(docs, size=size)).collect()
    assert len(got) == len(rows)
    for r in got:
        own = ranked([r.text or ""])
        if not any(c.isalpha() for c in r.text or ""):
            continue
        away = {lang: sum(abs(k - p.index(g)) if g in p else size for k, g in enumerate(own)) for lang, p in profiles.items()}
        assert r.lang_pred == min(away, key=away.get)
        assert math.isclose(r.score, 1 - min(away.values()) / (size * len(own)), abs_tol=1e-9)


def test_mix_reaches_targets(docs, rows, no_docs):
    got = mixing.copies_for_mix(docs).collect()
    assert len(got) == len(rows) and sorted(map(str, got)) == sorted(map(str, mixing.copies_for_mix(docs).collect()))
    by = defaultdict(list)
    for r in got:
        by[r.source].append(r)
    for own in by.values():
        assert own[0].source_size == sum(r.size for r in own)
        assert abs(sum(r.copies * r.size for r in own) - own[0].target) <= 2 * max(r.size for r in own)
        assert max(r.copies for r in own) <= 3
    assert math.isclose(sum(own[0].target for own in by.values()), sum(r.size for r in got))
    assert mixing.mixed(docs).count() == sum(r.copies for r in got)
    assert mixing.mixed(no_docs).count() == 0


def test_quality_counts(docs, rows, no_docs):
    want = Counter()
    for doc, text, *_ in rows:
        own = WORD.findall(text or "")
        count = Counter(tuple(own[k : k + 3]) for k in range(len(own) - 2))
        repeated = {k + j for k in range(len(own) - 2) if count[tuple(own[k : k + 3])] > 1 for j in range(3)}
        kept = [x for x in (text or "").split("\n") if WORD.search(x)]
        want[doc, len(own), sum(map(len, own)), len(kept) - len(set(kept)), len(repeated)] += 1
    got = quality.text_features(docs).select("doc_id", "n_words", "word_chars", "n_dup_lines", "n_repeat_words")
    assert Counter(tuple(r) for r in got.collect()) == want
    assert quality.with_quality(quality.text_features(no_docs)).count() == 0


def test_quality_agrees_with_labels(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").where("quality is not null").withColumnRenamed("quality", "label")
    found = quality.quality_report(spark, sf001).where("not base_failed").join(labels, "doc_id")
    assert found.agg(F.avg(F.expr("int(kept = (label = 1))"))).first()[0] > 0.97


def test_private_data(spark, no_docs):
    # Made-up addresses and numbers.
    texts = [
        "a@b.c_d@e.f a@b..c x@y.z.w..q",
        "1.2.3.4.5.6.7.8 0255.1.1.1 256.1.1.1 1.2.3.",
        "4111 1111-1111 1111, 4111111111111112, " + "4" * 20,
        "é +1 (234) 555-7788. +12 +999999999999999999",
        "",
        None,
        "9" * 20_000 + "a" * 20_000,
    ]
    want = {1: "ip:0:7,ip:8:15,ip:16:26", 2: "card:0:19", 3: "phone:2:19", 4: "", 5: "", 6: ""}
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    want[0] = ",".join(f"email:{m.start()}:{m.end()}" for m in email.finditer(texts[0]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = private.private_spans(docs).collect()
    assert {r.doc_id: ",".join(f"{s.kind}:{s.start}:{s.end}" for s in r.base_spans) for r in got} == want
    assert all({tuple(s) for s in r.base_spans} <= {tuple(s) for s in r.spans} for r in got)
    assert private.private_spans(no_docs).count() == 0


def test_long_secrets_are_marked_whole(spark):
    # Made-up tokens: one of 1200 characters, one whose first digit comes late.
    tokens = ["a1B2" * 300, "abcdefghij" * 6 + "7x"]
    docs = spark.createDataFrame([(k, f'so token = "{x}" it is') for k, x in enumerate(tokens)], "doc_id long, text string")
    pattern = next(x[2] for x in private.CANDIDATES if x[0] == "secret")
    found = docs.select("doc_id", private.spans("text", "", pattern).alias("s")).collect()
    assert {r.doc_id: [x.found for x in r.s] for r in found} == {k: [x] for k, x in enumerate(tokens)}


def test_national_numbers_and_disguised_addresses_are_added(spark):
    # Made-up numbers and addresses.
    texts = [f"so +49 {200 + k} {5550000 + 7 * k} or tel 0{200 + k} {5550000 + 3 * k}, a{k}@b{k}.org, order {10000 + k} {300 + k}" for k in range(600)]
    odd = ["phone: 030 5550123", "jane.doe [at] example [dot] org", "invoice 030 5550123", "see me (at) 3.14", "we met, 0305 5550123 it was"]
    docs = spark.createDataFrame([*enumerate(texts), *((1000 + k, x) for k, x in enumerate(odd))], "doc_id long, text string")
    got = {r.doc_id - 1000: [tuple(s)[1:] for s in r.spans] for r in private.private_spans(docs).where("doc_id >= 1000").collect()}
    assert got == {0: [(7, 18, "phone")], 1: [(0, 31, "email")], 2: [], 3: [], 4: [(8, 20, "phone")]}


def test_rare_kinds_keep_their_threshold(spark):
    """20,000 phone candidates do not crowd out 600 secrets; 20 cards are too few for a threshold."""
    kinds = spark.range(20_620).selectExpr("id", "case when id < 20000 then 'phone' when id < 20600 then 'secret' else 'card' end AS kind", "id % 2 AS label")
    rows = kinds.selectExpr("kind", "string(id) AS found", "double(label) AS label", "label = 1 AS exact", *[f"double({'label' if name == 'digits' else 0}) AS {name}" for name in private.FEATURES if not name.startswith("is_")], *[f"double(kind = '{name[3:]}') AS {name}" for name in private.FEATURES if name.startswith("is_")])
    assert set(private.learn_detector(rows, sample=500)[1]) == {"phone", "secret"}


def test_lattice_sums_all_segmentations(docs, rows, no_docs):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pieces = scoring.load_pieces(vocabulary)
    log_p = dict(zip(pieces.strings, pieces.log_p, strict=True))

    def total(rest: bytes) -> float:
        return sum(math.exp(log_p[rest[:k]]) * total(rest[k:]) for k in range(1, len(rest) + 1) if rest[:k] in log_p) if rest else 1.0

    own = [b"the", "né".encode(), b"q1", b"\xff"]
    # Equal lengths share a block; a word alone in its block takes another path.
    own += [b"thf", b"e\xcc\x81", b"thethe"]
    lattice, checked = scoring.Lattice(pieces), []
    for block in scoring.PieceFinder(pieces.strings).blocks(pa.array(own, pa.binary()), np.arange(len(own))):
        size = block["size"] - 3
        words = [block["words"][k : k + size] for k in range(0, len(block["words"]), size)]
        checked += words
        for found, word in zip(lattice.log_likelihoods(block), words, strict=True):
            assert math.isclose(found, math.log(total("▁".encode() + word)), rel_tol=1e-9)
        # Expected counts are the derivatives of the log likelihood by the log probabilities.
        times, expected = np.frombuffer(block["times"], np.int64), lattice.expected_counts(block)
        for piece in np.flatnonzero(expected):
            more = scoring.Pieces(pieces.strings, pieces.log_p + 1e-5 * (np.arange(len(pieces.log_p)) == piece))
            change = times @ (scoring.Lattice(more).log_likelihoods(block) - lattice.log_likelihoods(block)) / 1e-5
            assert math.isclose(change, expected[piece], rel_tol=1e-3, abs_tol=1e-6)
    assert sorted(checked) == sorted(own)

    learn = docs.withColumn("learn", F.col("doc_id") % 2 == 0)
    tokens = [[*WORD.findall(lower(text or "")), "\n"] for _, text, *_ in rows]
    count = Counter(w for (doc, *_), words in zip(rows, tokens, strict=True) if doc is not None and doc % 2 == 0 for w in words)
    size = count.total() + len(count) + 1
    want = sorted((str(doc), len(w), sum(count[x] > 0 for x in w), round(sum(math.log10((count[x] + 1) / size) for x in w), 6)) for (doc, *_), w in zip(rows, tokens, strict=True))
    got = scoring.score_documents(learn, vocabulary, rounds=2).collect()
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, round(r.base_score, 6)) for r in got) == want
    assert all(r.score < 0 and r.train_tokens == count.total() for r in got)
    assert scoring.score_documents(no_docs.withColumn("learn", F.lit(True)), vocabulary, rounds=2).count() == 0


def test_every_round_learns_from_all_words(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(scoring, "_reestimated", lambda pieces, words, ends: seen.append(words.agg(F.sum("n_known")).first()[0]) or pieces)
    docs = spark.range(210).selectExpr("id AS doc_id", "array_join(transform(sequence(1, 1000), k -> concat('w', id * 1000 + k)), ' ') AS text", "true AS learn")
    scoring.score_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert seen == [210_000] * 5


def test_a_long_unbroken_word_is_scored_whole(spark):
    # Made up to look like an encoded image of a megabyte inside a text.
    image = "iVBORw0KGgoAAAANSUhEUgAB" * 43_700
    docs = spark.createDataFrame([(1, f"see {image} here", True), (2, "see here", True)], "doc_id long, text string, learn boolean")
    found = {r.doc_id: r for r in scoring.score_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), rounds=2).collect()}
    assert found[1].n_tokens == found[1].n_known == 4
    assert -2e7 < found[1].score < found[2].score - 1e4
