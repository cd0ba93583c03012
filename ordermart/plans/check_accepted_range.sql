-- Staged lines whose discount rate lies outside zero to one.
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
SELECT order_id, line_number, loaded_at, discount_rate FROM stg_lineitems
WHERE discount_rate IS NOT NULL AND (discount_rate < 0 OR discount_rate > 1)
