-- Distinct line loads arriving more than seven days after shipping.
SELECT DISTINCT l_orderkey, l_linenumber, loaded_at, l_suppkey,
       CAST(date_diff('day', l_shipdate, CAST(loaded_at AS DATE)) AS INTEGER) AS lag_days
FROM order_lines WHERE date_diff('day', l_shipdate, CAST(loaded_at AS DATE)) > 7
