"""Document quality from many weak rules, weighted by how well they agree."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.shared import stored

_CLEAN = "20 * (n_symbols + n_capitals + n_stressed + n_marks) <= n_words"
#: (name, votes against, votes for) over the columns of :func:`text_features`; otherwise the rule abstains.
RULES = [
    ("symbols", "10 * n_symbols > n_words", "false"),
    ("word_length", "word_chars < 2 * n_words or word_chars > 12 * n_words", "false"),
    ("shouting", "10 * n_capitals > 3 * n_words", "false"),
    ("stress", "10 * n_stressed > n_words", "false"),
    ("lone_marks", "10 * n_marks > n_words", "false"),
    ("repeated_words", "10 * n_repeat_words > 3 * n_words", "false"),
    ("repeated_lines", "10 * n_dup_lines > 3 * n_lines", "false"),
    ("usual_words", "false", f"{_CLEAN} and word_chars between 3 * n_words and 9 * n_words"),
    ("varied_words", "false", f"{_CLEAN} and 5 * n_repeat_words <= n_words"),
    ("varied_lines", "false", f"{_CLEAN} and 5 * n_dup_lines <= n_lines"),
]
BASE_FAILED = "n_words < 50 or 100 * n_repeat_words > 50 * n_words"


def text_features(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add counts of words, symbols and repetitions to ``docs`` (columns of these names are replaced).

    Null texts count as empty.  Repeated words are those in windows of three words found twice or more in the
    text.  Window hashes are sorted together with their places, which fill as many low bits as the text
    needs, so equal windows become neighbours without a shuffle.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    made = ["n_words", "word_chars", "n_symbols", "n_capitals", "n_stressed", "n_marks", "n_lines", "n_dup_lines", "n_repeat_words"]
    docs = docs.drop(*made)
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    d = docs.withColumns(
        {
            "_words": F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]++"), F.lit(0)),
            "_lines": lines,
            "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
            "n_capitals": F.regexp_count(text, F.lit(r"(?<![A-Za-z])[A-Z]{2,}+(?![A-Za-z])")).cast("long"),
            "n_stressed": F.regexp_count(text, F.lit(r"[!?]{2,}+")).cast("long"),
            "n_marks": F.regexp_count(text, F.lit(r"(?<![^\x20\x09-\x0D])[!-/:-@\[-`{-~](?![^\x20\x09-\x0D])")).cast("long"),
        }
    )
    d = d.withColumns(
        {
            "_hashes": F.transform("_words", lambda w: F.xxhash64(w)),
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        }
    )
    windows = F.greatest(F.col("n_words").cast("int") - 2, F.lit(0))
    two = F.zip_with(F.slice("_hashes", F.lit(1), windows), F.slice("_hashes", F.lit(2), windows), lambda a, b: F.xxhash64(a, b))
    d = d.withColumn("_windows", F.zip_with(two, F.slice("_hashes", F.lit(3), windows), lambda a, b: F.xxhash64(a, b)))
    d = d.withColumn("_places", F.expr("shiftleft(1L, length(bin(n_words))) - 1"))
    d = d.withColumn("_sorted", F.expr("array_sort(transform(_windows, (x, i) -> (x & ~_places) | i))").cast("array<bigint>"))
    d = d.withColumn(
        "_again",
        F.expr("""array_sort(array_distinct(flatten(filter(
            zip_with(_sorted, slice(_sorted, 2, greatest(size(_sorted), 1)), (a, b) -> if((a ^ b) & ~_places = 0, array(a & _places, b & _places), null)),
            x -> x is not null))))"""),
    )
    covered = F.expr("""aggregate(zip_with(_again, slice(_again, 2, greatest(size(_again), 1)), (a, b) -> least(3L, coalesce(b - a, 3L))), 0L, (n, x) -> n + x)""")
    return d.withColumn("n_repeat_words", covered).select(*docs.columns, *made)


def _vote(against: str, in_favour: str) -> Column:
    return F.when(F.expr(against), -1).when(F.expr(in_favour), 1).otherwise(0)


def fit_rules(features: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, rounds: int = 50) -> list[float]:
    """The log odds that each rule is right when it votes.

    Expectation-maximisation over the counts of vote patterns, of which there are at most 3 ** rules: documents'
    probabilities follow from the rules' accuracies, and these from how often each rule agrees with them.
    Good and bad are taken as equally likely before any vote, so one trusted rule can outvote the abstaining.
    Every rule starts as right in nine of ten votes, which also counts as ten votes seen.
    """
    names = [name for name, _, _ in rules]
    rows = features.select(*[_vote(a, b).alias(name) for name, a, b in rules]).groupBy(*names).count().collect()
    patterns = [([row[name] for name in names], row["count"]) for row in rows]
    weights = [math.log(9)] * len(names)
    for _ in range(rounds):
        right, voted = [9.0] * len(names), [10.0] * len(names)
        for votes, n in patterns:
            good = 1 / (1 + math.exp(-sum(w * v for w, v in zip(weights, votes, strict=True))))
            for rule, vote in enumerate(votes):
                voted[rule] += n * abs(vote)
                right[rule] += n * (good if vote > 0 else 1 - good) * abs(vote)
        weights = [math.log(r / (v - r)) for r, v in zip(right, voted, strict=True)]
    return weights


def with_quality(features: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, min_quality: float = 0.5) -> DataFrame:
    """Add ``quality`` (the probability of a good document), ``base_failed`` and ``kept``.

    A document is kept with a quality of ``min_quality`` or more, unless it has under 50 words or mostly
    repeated ones.
    """
    odds = F.lit(0.0)
    for (_, against, in_favour), weight in zip(rules, fit_rules(features, rules), strict=True):
        odds = odds + weight * _vote(against, in_favour)
    quality = 1 / (1 + F.exp(-odds))
    return features.withColumn("base_failed", F.expr(BASE_FAILED)).withColumn("quality", quality).withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= min_quality))


def quality_report(spark: SparkSession, location: str) -> DataFrame:
    """Counts, quality and verdict of every document."""
    docs = spark.read.parquet(f"{location}/documents.parquet").select("doc_id", "text")
    found = with_quality(stored(text_features(docs).drop("text"), "features"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")
