"""The project's 67 data tests on staging and marts.

Listed per model as (column, test, arguments).  Accepted value lists and
bounds come from :mod:`ordermart.functions.expressions`.
"""

from __future__ import annotations

from ordermart.functions.expressions import (
    CUSTOMER_TIERS,
    MARKET_SEGMENTS,
    ORDER_STATUSES,
    RETURN_FLAGS,
    RFM_SEGMENT_NAMES,
)
from ordermart.operators.quality import Rule, RuleSet


def _nn(model: str, *columns: str) -> list[Rule]:
    return [Rule(model, c, "not_null") for c in columns]


STAGING_RULES = [
    *_nn("stg_orders", "order_id", "customer_id", "order_status", "order_total_price", "order_date"),
    Rule("stg_orders", "order_id", "unique"),
    Rule("stg_orders", "order_status", "accepted_values", values=ORDER_STATUSES),
    Rule("stg_orders", "customer_id", "relationships", parent="stg_customers", parent_field="customer_id"),
    *_nn("stg_lineitems", "order_id", "line_number", "gross_amount", "discount_rate"),
    Rule("stg_lineitems", "return_flag", "accepted_values", values=RETURN_FLAGS),
    Rule("stg_lineitems", "discount_rate", "accepted_range", lo=0, hi=1),
    *_nn("stg_customers", "customer_id", "market_segment"),
    Rule("stg_customers", "customer_id", "unique"),
    Rule("stg_customers", "market_segment", "accepted_values", values=MARKET_SEGMENTS),
    *_nn("stg_parts", "part_id", "retail_price"),
    Rule("stg_parts", "part_id", "unique"),
    *_nn("stg_suppliers", "supplier_id"),
    Rule("stg_suppliers", "supplier_id", "unique"),
    *_nn("stg_nations", "nation_id"),
    Rule("stg_nations", "nation_id", "unique"),
    *_nn("stg_regions", "region_id"),
    Rule("stg_regions", "region_id", "unique"),
]

MART_RULES = [
    *_nn("mart_orders", "order_id", "customer_id", "order_status", "order_total_price", "order_date"),
    Rule("mart_orders", "order_id", "unique"),
    Rule("mart_orders", "order_status", "accepted_values", values=ORDER_STATUSES),
    Rule("mart_orders", "customer_id", "relationships", parent="mart_customers", parent_field="customer_id"),
    *_nn("mart_customers", "customer_id", "total_orders", "lifetime_revenue", "customer_tier"),
    Rule("mart_customers", "customer_id", "unique"),
    Rule("mart_customers", "customer_tier", "accepted_values", values=CUSTOMER_TIERS),
    *_nn(
        "mart_customers_rfm",
        "customer_id",
        "customer_name",
        "market_segment",
        "customer_tier",
        "total_orders",
        "lifetime_revenue",
        "last_order_date",
        "days_since_last_order",
        "recency_score",
        "frequency_score",
        "monetary_score",
        "rfm_score",
        "rfm_segment",
    ),
    Rule("mart_customers_rfm", "customer_id", "unique"),
    Rule("mart_customers_rfm", "customer_tier", "accepted_values", values=CUSTOMER_TIERS),
    Rule("mart_customers_rfm", "market_segment", "accepted_values", values=MARKET_SEGMENTS),
    Rule("mart_customers_rfm", "rfm_segment", "accepted_values", values=RFM_SEGMENT_NAMES),
    Rule("mart_customers_rfm", "recency_score", "accepted_range", lo=1, hi=5),
    Rule("mart_customers_rfm", "frequency_score", "accepted_range", lo=1, hi=5),
    Rule("mart_customers_rfm", "monetary_score", "accepted_range", lo=1, hi=5),
    Rule("mart_customers_rfm", "rfm_score", "accepted_range", lo=3, hi=15),
    Rule("mart_customers_rfm", "customer_id", "relationships", parent="mart_customers", parent_field="customer_id"),
    *_nn("mart_revenue_by_month", "order_month", "order_count", "gross_revenue", "net_revenue"),
]

STAGING_RULE_SET = RuleSet(STAGING_RULES)
MART_RULE_SET = RuleSet(MART_RULES)
ALL_RULES = RuleSet(STAGING_RULES + MART_RULES)
