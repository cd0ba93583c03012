-- Segment and ship mode spellings that differ only by case or outer white space.
SELECT 'c_mktsegment' AS column_name, c_mktsegment AS stored_value,
       upper(regexp_replace(c_mktsegment, '^[ \t]+|[ \t]+$', '', 'g')) AS canonical, count(*) AS rows,
       c_mktsegment = upper(regexp_replace(c_mktsegment, '^[ \t]+|[ \t]+$', '', 'g')) AS is_canonical
FROM customer_accounts WHERE c_mktsegment IS NOT NULL GROUP BY c_mktsegment
UNION ALL
SELECT 'l_shipmode', l_shipmode, upper(regexp_replace(l_shipmode, '^[ \t]+|[ \t]+$', '', 'g')), count(*),
       l_shipmode = upper(regexp_replace(l_shipmode, '^[ \t]+|[ \t]+$', '', 'g'))
FROM order_lines WHERE l_shipmode IS NOT NULL GROUP BY l_shipmode
