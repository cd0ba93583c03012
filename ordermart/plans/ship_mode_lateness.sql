-- Late, on-time and early deliveries and transit time by ship mode and ship year.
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
)
SELECT ship_mode, ship_year, lines, late, on_time, early,
       CAST(CASE WHEN received = 0 THEN NULL ELSE CAST(sign((receive_days) * (received)) * ((2 * abs(receive_days) * 100 + abs(received)) // (2 * abs(received))) AS DECIMAL(38, 0)) * 0.01 END AS DECIMAL(10, 2)) AS avg_days_to_receive
FROM (
    SELECT ship_mode, CAST(year(ship_date) AS INTEGER) AS ship_year, count(*) AS lines,
           count(*) FILTER (WHERE days_late > 0) AS late, count(*) FILTER (WHERE days_late = 0) AS on_time,
           count(*) FILTER (WHERE days_late < 0) AS early,
           sum(days_to_receive) AS receive_days, count(days_to_receive) AS received
    FROM stg_lineitems GROUP BY ALL
)
