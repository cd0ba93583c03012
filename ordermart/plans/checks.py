"""Data-quality jobs over one source location.

Violation lists for the staged models, the 67-rule test run, and checks on
the raw sources themselves: schema contract, volume, freshness, repeated
loads, and the trend of past test results.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.functions.expressions import MARKET_SEGMENTS, ORDER_STATUSES, RETURN_FLAGS, as_timestamp
from ordermart.operators import quality as Q
from ordermart.operators.ranking import latest_per_key
from ordermart.operators.staging import load_staged
from ordermart.plans.models import location_root
from ordermart.sources import schemas as S
from ordermart.sources.io import append_rows, read_appended, read_raw, read_source, utc_now

# ---------------------------------------------------------------- violation lists


def check_not_null(spark: SparkSession, location: str) -> DataFrame:
    """Staged order rows missing a required value, one row per missing value."""
    orders = load_staged(spark, location).orders
    required = ["order_id", "customer_id", "order_status", "order_total_price", "order_date"]
    return Q.not_null_violations(orders, required, ["order_id", "loaded_at"])


def check_unique(spark: SparkSession, location: str) -> DataFrame:
    """Key values carried by more than one row of a staged model that must be unique."""
    s = load_staged(spark, location)
    keyed = [
        ("stg_orders", s.orders, "order_id"),
        ("stg_customers", s.customers, "customer_id"),
        ("stg_parts", s.parts, "part_id"),
        ("stg_suppliers", s.suppliers, "supplier_id"),
        ("stg_nations", s.nations, "nation_id"),
        ("stg_regions", s.regions, "region_id"),
    ]
    parts = [
        Q.unique_violations(df, key).select(
            F.lit(model).alias("model_name"), F.col(key).cast("bigint").alias("key_value"), "row_count"
        )
        for model, df, key in keyed
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_accepted_values(spark: SparkSession, location: str) -> DataFrame:
    """Enumerated staged values outside their accepted lists, with how often each occurs."""
    s = load_staged(spark, location)
    rules = [
        ("stg_orders", s.orders, "order_status", ORDER_STATUSES),
        ("stg_lineitems", s.lineitems, "return_flag", RETURN_FLAGS),
        ("stg_customers", s.customers, "market_segment", MARKET_SEGMENTS),
    ]
    parts = [
        Q.accepted_values_violations(df, column, values).select(
            F.lit(model).alias("model_name"), F.lit(column).alias("column_name"), F.col(column).alias("value"), "row_count"
        )
        for model, df, column, values in rules
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def check_accepted_range(spark: SparkSession, location: str) -> DataFrame:
    """Staged lines whose discount rate lies outside 0 to 1."""
    lines = load_staged(spark, location).lineitems
    return Q.range_violations(lines, "discount_rate", 0, 1).select("order_id", "line_number", "loaded_at", "discount_rate")


def check_relationships(spark: SparkSession, location: str) -> DataFrame:
    """Orders whose customer is unknown and lines whose order is unknown."""
    s = load_staged(spark, location)
    orphans = Q.relationship_violations(s.orders, "customer_id", s.customers, "customer_id").select(
        F.lit("orders_to_customers").alias("rule"),
        F.col("order_id").alias("child_key"),
        F.col("customer_id").alias("parent_key"),
        "loaded_at",
    )
    lines = Q.relationship_violations(s.lineitems, "order_id", s.orders, "order_id").select(
        F.lit("lines_to_orders").alias("rule"),
        F.col("order_id").alias("child_key"),
        F.col("order_id").alias("parent_key"),
        "loaded_at",
    )
    return orphans.unionByName(lines)


# ---------------------------------------------------------------- the rule suite


HISTORY_SCHEMA = T.StructType([*S.RULE_RESULTS.schema.fields, T.StructField("logged_at", T.TimestampNTZType())])


def rule_history_path(spark: SparkSession, location: str, workdir: str | None = None) -> str:
    """Where the test runs over one source location keep their results."""
    return f"{location_root(spark, location, workdir)}/rule_history"


def rule_history(spark: SparkSession, path: str) -> DataFrame:
    """Results of all stored test runs, as in ``rule_results``; a run repeated under its time replaces the earlier one."""
    stored = read_appended(spark, path, HISTORY_SCHEMA)
    newest = latest_per_key(stored, ["run_at", "model_name", "column_name", "test_name"], [F.col("logged_at").desc()])
    return newest.drop("logged_at")


def run_rules(spark: SparkSession, models: dict[str, DataFrame], rule_set, history_root: str | None, run_at=None) -> DataFrame:
    """Evaluate a rule set; its results, with the rows checked, are appended to the result history.

    The report has one row per rule, a bounded result, so it is collected once
    and the history and the caller see the same run.
    """
    results = Q.with_status(Q.evaluate_rules(models, rule_set))
    found = results.collect()
    if history_root:
        run_at, logged_at = as_timestamp(run_at) or utc_now(), utc_now()
        checked = {r["model_name"]: r["rows_checked"] for r in Q.row_counts(models, rule_set.models).collect()}
        rows = [(run_at, r["model_name"], r["column_name"], r["test_name"], r["failures"], checked[r["model_name"]], r["status"], logged_at) for r in found]
        append_rows(spark, history_root, rows, HISTORY_SCHEMA)
    return spark.createDataFrame(found, schema=results.schema)


# ---------------------------------------------------------------- raw-source checks

DOMAIN_CHECKS = {
    ("order_headers", "o_orderstatus"): lambda c: ~c.isin(*ORDER_STATUSES),
    ("order_lines", "l_returnflag"): lambda c: ~c.isin(*RETURN_FLAGS),
    ("customer_accounts", "c_mktsegment"): lambda c: ~c.isin(*MARKET_SEGMENTS),
    ("order_lines", "l_discount"): lambda c: (c < 0) | (c > 1),
}

CONTRACT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("present", T.BooleanType()),
        T.StructField("type_ok", T.BooleanType()),
        T.StructField("bad_values", T.LongType()),
    ]
)


def source_contract(spark: SparkSession, location: str, tables=S.STAGED_SOURCES) -> DataFrame:
    """Per declared raw column: present, of the declared type, and values outside its domain."""
    rows = []
    for name in tables:
        table = S.SOURCES[name]
        raw = read_raw(spark, location, name)
        fields = {f.name: f.dataType for f in raw.schema.fields}
        domain = {
            c.raw: DOMAIN_CHECKS[(name, c.raw)]
            for c in table.columns
            if (name, c.raw) in DOMAIN_CHECKS and fields.get(c.raw) == c.dtype
        }
        counts = {}
        if domain:
            agg = raw.agg(
                *[F.count_if(F.col(col).isNotNull() & check(F.col(col))).alias(col) for col, check in domain.items()]
            ).first()
            counts = agg.asDict()
        for c in table.columns:
            present = c.raw in fields
            type_ok = (fields[c.raw] == c.dtype) if present else None
            bad = None if not type_ok else int(counts.get(c.raw, 0))
            rows.append((name, c.raw, present, type_ok, bad))
    return spark.createDataFrame(rows, CONTRACT_SCHEMA)


def check_source_contract(spark: SparkSession, location: str) -> DataFrame:
    return source_contract(spark, location)


VOLUME_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)


def check_volume(
    spark: SparkSession,
    location: str,
    bounds: dict[str, tuple[int, int | None]] | None = None,
    tables=S.STAGED_SOURCES,
) -> DataFrame:
    """Row count per raw source and 'error' when it is empty or outside its bounds."""
    bounds = bounds or {}
    counted = None
    for name in tables:
        part = read_raw(spark, location, name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        counted = part if counted is None else counted.unionByName(part)
    lo = F.col("_lo")
    hi = F.col("_hi")
    limits = spark.createDataFrame(
        [(n, int(bounds.get(n, (1, None))[0]), bounds.get(n, (1, None))[1]) for n in tables],
        "table_name string, _lo bigint, _hi bigint",
    )
    rc = F.col("row_count")
    return (
        counted.join(F.broadcast(limits), "table_name")
        .select(
            "table_name",
            "row_count",
            F.when((rc == 0) | (rc < lo) | (hi.isNotNull() & (rc > hi)), "error").otherwise("pass").alias("status"),
        )
    )


def source_freshness(
    spark: SparkSession,
    location: str,
    now=None,
    warn_after: dt.timedelta = dt.timedelta(days=7),
    error_after: dt.timedelta = dt.timedelta(days=30),
) -> DataFrame:
    """Age of the newest load of each raw order source, with warn and error thresholds."""
    now = as_timestamp(now) or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    parts = None
    for name in ("order_headers", "order_lines"):
        part = read_source(spark, location, name).agg(F.max("loaded_at").alias("max_loaded_at")).select(
            F.lit(name).alias("source_table"), "max_loaded_at"
        )
        parts = part if parts is None else parts.unionByName(part)
    now_col = F.lit(now).cast("timestamp_ntz")
    age_s = F.timestamp_diff("SECOND", F.col("max_loaded_at"), now_col).cast("bigint")
    older_than = lambda age: F.col("max_loaded_at") < F.lit(now - age).cast("timestamp_ntz")
    return parts.select(
        "source_table",
        "max_loaded_at",
        age_s.alias("age_seconds"),
        F.when(F.col("max_loaded_at").isNull(), "error")
        .when(older_than(error_after), "error")
        .when(older_than(warn_after), "warn")
        .otherwise("pass")
        .alias("status"),
    )


def stored_quality_trend(spark: SparkSession, location: str, lookback: int = 3, workdir: str | None = None) -> DataFrame:
    """:func:`quality_trend` over the source's results and those of all test runs stored since."""
    own = rule_history(spark, rule_history_path(spark, location, workdir))
    return quality_trend(spark, location, lookback, read_source(spark, location, "rule_results").unionByName(own))


#: JSON times are cut to milliseconds otherwise.
MICROSECONDS = {name: "yyyy-MM-dd'T'HH:mm:ss.SSSSSS" for name in ("timestampFormat", "timestampNTZFormat")}


def duplicate_load_report(spark: SparkSession, location: str) -> DataFrame:
    """Exact re-deliveries and conflicting versions per natural key of each raw source.

    Rows are compared through a SHA-256 digest of all their columns (NULLs
    distinguished from values), so only key and digest are shuffled, not the
    long text columns.
    """
    parts = None
    for name, key in S.NATURAL_KEYS.items():
        raw = read_source(spark, location, name)
        digest = F.sha2(F.to_json(F.struct(*[F.col(c) for c in raw.columns]), MICROSECONDS), 256)
        distinct_rows = raw.groupBy(*key, digest.alias("_row")).agg(F.count(F.lit(1)).alias("_n"))
        per_key = distinct_rows.groupBy(*key).agg(F.count(F.lit(1)).alias("_versions"), F.sum("_n").alias("_rows"))
        part = per_key.agg(
            F.sum("_rows").alias("row_count"),
            F.sum("_versions").alias("_distinct"),
            F.count_if(F.col("_versions") > 1).alias("conflicting_keys"),
        ).select(
            F.lit(name).alias("table_name"),
            F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
            F.coalesce(F.col("row_count") - F.col("_distinct"), F.lit(0)).cast("bigint").alias("exact_repeats"),
            F.col("conflicting_keys").cast("bigint").alias("conflicting_keys"),
        )
        parts = part if parts is None else parts.unionByName(part)
    return parts


def quality_trend(spark: SparkSession, location: str, lookback: int = 3, results: DataFrame | None = None) -> DataFrame:
    """Rules whose failure rate rose strictly over each of their last ``lookback`` usable runs.

    ``results`` are by default the source's ``rule_results``; see :func:`stored_quality_trend` for later test runs.
    """
    rr = results if results is not None else read_source(spark, location, "rule_results")
    rule = ["model_name", "column_name", "test_name"]
    usable = (
        rr.select(*rule, "run_at", "failures", "rows_checked")
        .distinct()
        .where(F.col("failures").isNotNull() & (F.col("rows_checked") != 0) & F.col("rows_checked").isNotNull())
        .withColumn("rate", F.col("failures").cast("double") / F.col("rows_checked").cast("double"))
    )
    by_time = Window.partitionBy(*rule).orderBy("run_at")
    latest_first = Window.partitionBy(*rule).orderBy(F.col("run_at").desc())
    marked = usable.withColumn("_rose", F.col("rate") > F.lag("rate").over(by_time)).withColumn(
        "_recent", F.row_number().over(latest_first)
    )
    per_rule = marked.groupBy(*rule).agg(
        F.count(F.lit(1)).alias("_runs"),
        F.max_by("run_at", "run_at").alias("last_run_at"),
        F.max_by("rate", "run_at").alias("last_rate"),
        F.count_if((F.col("_recent") <= lookback) & F.coalesce(F.col("_rose"), F.lit(False))).alias("_rises"),
    )
    return per_rule.select(
        *rule,
        "last_run_at",
        "last_rate",
        ((F.col("_runs") >= lookback + 1) & (F.col("_rises") == lookback)).alias("rising"),
    )
