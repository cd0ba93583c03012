"""Data-quality checks as DataFrames of violations or counts.

Row-level rules (not null, accepted range) over one model are folded into a
single aggregate, so a model is scanned once for all of them; key-level rules
(unique, accepted values, relationships) each need their own grouping or
anti join.  Only counts, never rows, reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _each_run(spans: DataFrame) -> DataFrame:
    """Counts of rows by the span of runs they belong to, repeated for each ``run`` of the span."""
    return spans.withColumn("run", F.explode(F.sequence("since", "until"))).drop("since", "until")


def row_counts(models: dict[str, DataFrame], names: Sequence[str], runs: int | None = None) -> DataFrame:
    """Rows of each named model: ``model_name, rows_checked``.

    With ``runs``, as in :func:`evaluate_rules`, by ``run`` as well.
    """
    if runs is not None:
        spans = [models[name].groupBy("since", "until").agg(F.count(F.lit(1)).alias("rows_checked")).withColumn("model_name", F.lit(name)) for name in names]
        none = models[names[0]].sparkSession.createDataFrame([(0, name, k) for name in names for k in range(runs)], "rows_checked long, model_name string, run int")
        counts = _each_run(reduce(DataFrame.unionByName, spans)).unionByName(none)
        return counts.groupBy("model_name", "run").agg(F.sum("rows_checked").alias("rows_checked"))
    counts = [models[name].agg(F.count(F.lit(1)).alias("rows_checked")).select(F.lit(name).alias("model_name"), "rows_checked") for name in names]
    return reduce(DataFrame.unionByName, counts)


def not_null_violations(df: DataFrame, columns: Sequence[str], id_columns: Sequence[str]) -> DataFrame:
    """One row per input row and listed column that is NULL there (``column_name``)."""
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]))
    return (
        df.where(F.greatest(*[F.col(c).isNull() for c in columns]) if len(columns) > 1 else F.col(columns[0]).isNull())
        .select(*id_columns, F.explode(missing).alias("column_name"))
    )


def unique_violations(df: DataFrame, key: str) -> DataFrame:
    """One row per non-NULL key value found on two or more rows, with ``row_count``."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )


def accepted_values_violations(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """One row per non-NULL value outside ``values`` (exact comparison), with ``row_count``."""
    c = F.col(column)
    return df.where(c.isNotNull() & ~c.isin(*values)).groupBy(column).agg(F.count(F.lit(1)).alias("row_count"))


def out_of_range(column: str | Column, lo, hi) -> Column:
    c = F.col(column) if isinstance(column, str) else column
    cond = F.lit(False)
    if lo is not None:
        cond = cond | (c < F.lit(lo))
    if hi is not None:
        cond = cond | (c > F.lit(hi))
    return c.isNotNull() & cond


def range_violations(df: DataFrame, column: str, lo, hi) -> DataFrame:
    """Rows whose non-NULL value lies outside the inclusive bounds."""
    return df.where(out_of_range(column, lo, hi))


def relationship_violations(child: DataFrame, column: str, parent: DataFrame, field_name: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row."""
    keys = parent.select(F.col(field_name).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    return child.where(F.col(column).isNotNull()).join(
        keys, child[column] == keys["_parent_key"], "left_anti"
    )


# --------------------------------------------------------------------------
# Rule suites


@dataclass(frozen=True)
class Rule:
    model: str
    column: str
    test: str
    values: tuple = ()
    lo: object = None
    hi: object = None
    parent: str | None = None
    parent_field: str | None = None


@dataclass
class RuleSet:
    rules: list[Rule] = field(default_factory=list)

    def for_model(self, model: str) -> list[Rule]:
        return [r for r in self.rules if r.model == model]

    @property
    def models(self) -> list[str]:
        return list(dict.fromkeys(r.model for r in self.rules))


def _row_level_counts(model: str, df: DataFrame, rules: list[Rule], by: Sequence[str] = ()) -> DataFrame | None:
    """All not-null and range rules of one model in a single aggregate, unpivoted to rows, for each group of ``by``."""
    row_rules = [r for r in rules if r.test in ("not_null", "accepted_range")]
    if not row_rules:
        return None
    aggs = []
    for i, r in enumerate(row_rules):
        cond = F.col(r.column).isNull() if r.test == "not_null" else out_of_range(r.column, r.lo, r.hi)
        aggs.append(F.count_if(cond).alias(f"_c{i}"))
    counts = df.groupBy(*by).agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(r.column).alias("column_name"),
                    F.lit(r.test).alias("test_name"),
                    F.col(f"_c{i}").alias("failures"),
                )
                for i, r in enumerate(row_rules)
            ]
        )
    )
    return counts.select(*by, stacked.alias("r")).select(
        F.lit(model).alias("model_name"), "r.column_name", "r.test_name", F.col("r.failures").cast("bigint").alias("failures"), *by
    )


def _tagged(model: str, r: Rule, failures: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return failures.select(
        F.lit(model).alias("model_name"),
        F.lit(r.column).alias("column_name"),
        F.lit(r.test).alias("test_name"),
        F.col("failures").cast("bigint").alias("failures"),
        *by,
    )


def _evaluate_by_run(models: dict[str, DataFrame], rule_set: RuleSet, runs: int) -> DataFrame:
    """The rules' failures in each run; a key is grouped or joined once for all runs."""
    seen = [(F.col("since") <= k) & (F.col("until") >= k) for k in range(runs)]
    in_run = [F.col(f"_r{k}") for k in range(runs)]
    spark = models[rule_set.models[0]].sparkSession
    none = [(r.model, r.column, r.test, 0, k) for r in rule_set.rules for k in range(runs)]
    parts = [spark.createDataFrame(none, "model_name string, column_name string, test_name string, failures long, run int")]
    for model in rule_set.models:
        df, rules = models[model], rule_set.for_model(model)
        row_level = _row_level_counts(model, df, rules, ("since", "until"))
        if row_level is not None:
            parts.append(_each_run(row_level))
        for r in rules:
            c = F.col(r.column)
            if r.test in ("unique", "accepted_values"):
                tested, least = (c.isNotNull(), 2) if r.test == "unique" else (c.isNotNull() & ~c.isin(*r.values), 1)
                rows = df.where(tested).groupBy(c).agg(*[F.count_if(s).alias(f"_r{k}") for k, s in enumerate(seen)])
                failed = [n >= least for n in in_run]
            elif r.test == "relationships":
                parent = models[r.parent].where(F.col(r.parent_field).isNotNull()).groupBy(F.col(r.parent_field).alias("_parent_key"))
                keys = parent.agg(*[F.max(s).alias(f"_r{k}") for k, s in enumerate(seen)])
                rows = df.where(c.isNotNull()).join(keys, c == F.col("_parent_key"), "left")
                failed = [s & ~F.coalesce(found, F.lit(False)) for s, found in zip(seen, in_run)]
            else:
                continue
            counts = rows.agg(F.array(*[F.count_if(f) for f in failed]).alias("_counts"))
            parts.append(_tagged(model, r, counts.select(F.posexplode("_counts").alias("run", "failures")), ("run",)))
    keys = ("model_name", "column_name", "test_name", "run")
    return reduce(DataFrame.unionByName, parts).groupBy(*keys).agg(F.sum("failures").alias("failures"))


def evaluate_rules(models: dict[str, DataFrame], rule_set: RuleSet, runs: int | None = None) -> DataFrame:
    """Failure count per rule: ``model_name, column_name, test_name, failures``.

    not_null counts NULL rows; unique counts distinct non-NULL values on more
    than one row; accepted_values counts distinct non-NULL values outside the
    list; accepted_range counts non-NULL values outside the bounds;
    relationships counts child rows whose non-NULL key has no parent.  Every
    rule yields a row, also on an empty model.

    With ``runs``, the models hold the rows of that many runs: each row belongs
    to the runs from ``since`` to ``until``, counted from 0.  The result then
    has a row for each rule and ``run``.
    """
    if runs is not None:
        return _evaluate_by_run(models, rule_set, runs)
    parts: list[DataFrame] = []
    for model in rule_set.models:
        df = models[model]
        rules = rule_set.for_model(model)
        row_level = _row_level_counts(model, df, rules)
        if row_level is not None:
            parts.append(row_level)
        for r in rules:
            if r.test == "unique":
                failures = unique_violations(df, r.column).agg(F.count(F.lit(1)).alias("failures"))
            elif r.test == "accepted_values":
                failures = accepted_values_violations(df, r.column, r.values).agg(
                    F.count(F.lit(1)).alias("failures")
                )
            elif r.test == "relationships":
                failures = relationship_violations(df, r.column, models[r.parent], r.parent_field).agg(
                    F.count(F.lit(1)).alias("failures")
                )
            else:
                continue
            parts.append(_tagged(model, r, failures))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def with_status(results: DataFrame) -> DataFrame:
    return results.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))
