-- Per supplier and ship month: late rate against the twelve months before.
WITH stg_lineitems AS (
    SELECT l_orderkey AS order_id, l_partkey AS part_id, l_suppkey AS supplier_id, l_linenumber AS line_number,
           l_quantity AS quantity, l_extendedprice AS gross_amount, l_discount AS discount_rate, l_tax AS tax_rate,
           CAST(round(l_extendedprice * (1 - l_discount), 2) AS DECIMAL(12, 2)) AS net_amount,
           CAST(round(l_extendedprice * (1 - l_discount) * (1 + l_tax), 2) AS DECIMAL(12, 2)) AS net_amount_with_tax,
           l_returnflag AS return_flag, l_linestatus AS line_status, l_shipdate AS ship_date,
           l_commitdate AS commit_date, l_receiptdate AS receipt_date,
           CAST(date_diff('day', l_shipdate, l_receiptdate) AS INTEGER) AS days_to_receive,
           CAST(date_diff('day', l_commitdate, l_receiptdate) AS INTEGER) AS days_late,
           l_shipinstruct AS ship_instructions, l_shipmode AS ship_mode, l_comment AS line_comment, loaded_at
    FROM order_lines
),
m AS (
    SELECT supplier_id, CAST(date_trunc('month', ship_date) AS DATE) AS ship_month, count(*) AS lines,
           count(*) FILTER (WHERE days_late > 0) AS late
    FROM stg_lineitems GROUP BY ALL
),
t AS (
    SELECT *,
           CAST(coalesce(sum(lines) OVER w, 0) AS BIGINT) AS prior_lines,
           CAST(coalesce(sum(late) OVER w, 0) AS BIGINT) AS prior_late
    FROM m
    WINDOW w AS (PARTITION BY supplier_id ORDER BY year(ship_month) * 12 + month(ship_month)
                 RANGE BETWEEN 12 PRECEDING AND 1 PRECEDING)
),
r AS (
    SELECT *, CAST(CAST(sign((late) * (lines)) * ((2 * abs(late) * 10000 + abs(lines)) // (2 * abs(lines))) AS DECIMAL(38, 0)) * 0.0001 AS DECIMAL(10, 4)) AS late_rate,
           CAST(CASE WHEN prior_lines = 0 THEN NULL ELSE CAST(sign((prior_late) * (prior_lines)) * ((2 * abs(prior_late) * 10000 + abs(prior_lines)) // (2 * abs(prior_lines))) AS DECIMAL(38, 0)) * 0.0001 END AS DECIMAL(10, 4)) AS prior_late_rate
    FROM t
)
SELECT supplier_id, ship_month, lines, late, late_rate, prior_lines, prior_late, prior_late_rate,
       coalesce(late_rate - prior_late_rate > 0.10, false) AS slipping
FROM r
