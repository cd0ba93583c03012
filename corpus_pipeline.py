"""From raw documents to a training mix: language, repeated lines, near duplicates, leaks, source weights.

Each stage takes (spark, docs, location) and returns the documents it keeps, with the columns of ``docs``; the
last adds ``copy``, the number of each repetition.  :func:`run` stores the result of every stage, so that a
lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.language import UNDETERMINED, learn_profiles, with_language
from ordermart.llm.leaks import without_leaks
from ordermart.llm.lines import dedup_lines
from ordermart.llm.mixing import mixed
from ordermart.llm.near import without_near_duplicates
from ordermart.llm.shared import stored

#: Lowest score of text in a known language.  Its documents score over 0.38, also short ones; other languages in
#: the same script stay near 0.2, other scripts under 0.05.
MIN_LANGUAGE_SCORE = 0.3


def known_language(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Drop documents without letters and those unlike every language of the labelled documents."""
    found = with_language(docs, learn_profiles(docs))
    return found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE)).select(*docs.columns)


def unrepeated_lines(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Drop lines that many documents share from all but one of them."""
    edited = dedup_lines(docs)
    return edited.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def unleaked(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return without_leaks(docs, spark.read.parquet(f"{location}/benchmark.parquet"))


def weighted_mix(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Repeat or drop documents until sources have their weights."""
    return mixed(docs)


STAGES = [
    ("language identification", known_language),
    ("line deduplication", unrepeated_lines),
    ("near-duplicate join", one_of_each_group),
    ("benchmark decontamination", unleaked),
    ("source mixing", weighted_mix),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """All stages over the documents at ``location``."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, location), name.replace(" ", "-"))
    return docs
