"""Mix sources to target weights by repeating or dropping whole documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.llm.shared import stored

#: Documents rounded together in one step; one of them goes on to the next.
FAN_IN = 64

#: Two documents move words between their fractional copies until one has none or a whole copy.  ``down`` takes
#: words from the first, ``up`` from the second; the odds keep every document's expected copies.
_PAIR = """
    aggregate(
        units,
        named_struct('held', cast(null as struct<id: {id}, size: bigint, repeats: bigint, words: bigint, share: double>), 'done', cast(array() as array<struct<id: {id}, size: bigint, extra: int>>)),
        (acc, x) -> if(acc.held is null, named_struct('held', x.unit, 'done', acc.done),
            {step})
    )
"""
_STEP = """
    transform(
        array(named_struct(
            'h', acc.held, 'x', x.unit,
            'down', least(acc.held.share * acc.held.words, (1 - x.unit.share) * x.unit.words),
            'up', least(x.unit.share * x.unit.words, (1 - acc.held.share) * acc.held.words),
            'luck', pmod(xxhash64(acc.held.id, acc.held.size, x.unit.id, x.unit.size, {seed}), 9007199254740992) / 9007199254740992D)),
        p -> transform(
            array(if(p.luck * (p.down + p.up) < p.up, -p.down, p.up)),
            moved -> transform(
                array(named_struct('h', round(p.h.share + moved / p.h.words, 12), 'x', round(p.x.share - moved / p.x.words, 12))),
                s -> named_struct(
                    'held', case when s.h > 0 and s.h < 1 then named_struct('id', p.h.id, 'size', p.h.size, 'repeats', p.h.repeats, 'words', p.h.words, 'share', s.h)
                                 when s.x > 0 and s.x < 1 then named_struct('id', p.x.id, 'size', p.x.size, 'repeats', p.x.repeats, 'words', p.x.words, 'share', s.x) end,
                    'done', concat(acc.done,
                        if(s.h > 0 and s.h < 1, array(), array(named_struct('id', p.h.id, 'size', p.h.size, 'extra', cast(s.h as int)))),
                        if(s.x > 0 and s.x < 1, array(), array(named_struct('id', p.x.id, 'size', p.x.size, 'extra', cast(s.x as int)))))
                ))[0])[0])[0]
"""


def source_targets(sizes: DataFrame, max_repeats: int = 3) -> DataFrame:
    """Add ``target`` to (source, source_size, weight): the words that each source gives to the mix.

    The mix is as large as all sources.  Each gives words by its weight, but at most ``max_repeats`` times its
    size; the rest is shared by weight among the others.  With sources ordered by size over weight, those
    that reach their limit come first, and the others share at one rate: the largest that any split gives.
    """
    limit = F.col("source_size") * max_repeats
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    every, before = Window.partitionBy(), order.rowsBetween(Window.unboundedPreceding, -1)
    rest = F.sum("source_size").over(every) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    weights = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    rated = sizes.withColumn("rate", rest / weights)
    return rated.withColumn("target", F.least(limit.cast("double"), F.col("weight") * F.max("rate").over(every))).drop("rate")


def _rounded(units: DataFrame, seed: int) -> DataFrame:
    """(source, id, size, extra) for units with a fractional share of a copy: 1 if they get it, else 0.

    Pivotal rounding in a tree: groups of about ``FAN_IN`` units pair up until one of each is left; those
    form the groups of the next level.  The last one of a source is rounded to the nearest.
    """
    id_type = units.schema["unit"].dataType["id"].dataType.simpleString()
    fold = F.expr(_PAIR.format(id=id_type, step=_STEP.format(seed=seed)))
    done, level = [], 0
    while True:
        counts = units.groupBy("source").agg(F.count("*").alias("n"))
        most = counts.agg(F.max("n")).first()[0] or 0
        if most <= 1:
            break
        level += 1
        order = F.xxhash64("unit.id", "unit.size", F.lit(seed + level))
        group = F.pmod(order, F.ceil(F.col("n") / FAN_IN)).alias("group")
        grouped = units.join(counts.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).select("source", group, F.struct(order.alias("order"), "unit").alias("unit"))
        folded = grouped.groupBy("source", "group").agg(F.sort_array(F.collect_list("unit")).alias("units")).select("source", fold.alias("own"))
        folded = stored(folded, "rounding")
        done.append(folded.select("source", F.inline("own.done")))
        units = folded.where("own.held is not null").select("source", F.col("own.held").alias("unit"))
    result = units.select("source", "unit.id", "unit.size", (F.col("unit.share") >= 0.5).cast("int").alias("extra"))
    for more in done:
        result = result.unionByName(more)
    return result


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def copies_for_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3, seed: int = 7) -> DataFrame:
    """(id, source, size, source_size, target, copies), one row for each of ``docs``.

    Size is the number of words.  Sources, ordered by code point with null last, take ``weights`` in turn;
    :func:`source_targets` gives each its words.  All documents of a source get the same expected number of
    copies, rounded down or up so that the source's words stay within half a document of its target.  Rows
    alike in id, source and size get the same copies; documents without words get none.  Draws are hashes of
    ids and sizes, so reruns agree.
    """
    sized = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    targets = stored(source_targets(sources.withColumn("weight", weight), max_repeats).withColumn("rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))), "targets")
    targets = targets.withColumn("whole", F.floor(F.round("rate", 12))).withColumn("share", F.round(F.greatest(F.col("rate") - F.col("whole"), F.lit(0.0)), 12))

    same_source = F.col("source").eqNullSafe(F.col("_source"))
    shares = targets.where("share > 0 and share < 1").select(F.col("source").alias("_source"), "share")
    units = sized.where("size > 0").groupBy("source", "id", "size").agg(F.count("*").alias("repeats")).join(shares, same_source)
    unit = F.struct("id", "size", "repeats", (F.col("size") * F.col("repeats")).alias("words"), "share").alias("unit")
    extra = _rounded(stored(units.select("source", unit), "units"), seed).select(F.col("source").alias("_source"), F.col("id").alias("_id"), F.col("size").alias("_size"), "extra")
    found = sized.join(extra, same_source & F.col("id").eqNullSafe(F.col("_id")) & (F.col("size") == F.col("_size")), "left").drop("_source", "_id", "_size")
    found = found.join(targets.withColumnRenamed("source", "_source"), same_source)
    copies = F.when(F.col("size") > 0, F.col("whole") + F.coalesce("extra", F.lit(0))).otherwise(0).cast("long")
    return found.select(F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target", copies.alias("copies"))


def mixed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """The mix itself: each document as often as :func:`copies_for_mix` says, numbered from 1 in ``copy``."""
    docs = docs.drop("copy")
    copies = copies_for_mix(docs, id_col, text_col, source_col, **options).where("copies > 0").select(F.col(id_col).alias("_id"), F.col(source_col).alias("_source"), F.col("size").alias("_size"), "copies").distinct()
    copies = copies.withColumnRenamed("copies", "_copies")
    same = F.col(id_col).eqNullSafe(F.col("_id")) & F.col(source_col).eqNullSafe(F.col("_source")) & (word_count(F.col(text_col)) == F.col("_size"))
    return docs.join(copies, same).select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))).alias("copy"))


def mix_report(spark: SparkSession, location: str) -> DataFrame:
    """How many words of each document the mix takes, beside its source's size and target."""
    found = copies_for_mix(spark.read.parquet(f"{location}/documents.parquet"))
    return found.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
