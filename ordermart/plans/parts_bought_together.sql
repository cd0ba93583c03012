WITH held AS (SELECT DISTINCT l_orderkey, l_partkey FROM order_lines),
parts AS (SELECT l_partkey, count(*) AS n FROM held GROUP BY 1),
names AS (SELECT DISTINCT p_partkey, p_name FROM catalog_parts)
SELECT a.l_partkey AS part_a, b.l_partkey AS part_b, any_value(na.p_name) AS name_a, any_value(nb.p_name) AS name_b,
       count(*) AS orders_together, any_value(pa.n) AS orders_a, any_value(pb.n) AS orders_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT l_orderkey) FROM held) / (any_value(pa.n)::DOUBLE * any_value(pb.n)) AS lift
FROM held a
JOIN held b ON a.l_orderkey = b.l_orderkey AND a.l_partkey < b.l_partkey
JOIN parts pa ON pa.l_partkey = a.l_partkey
JOIN parts pb ON pb.l_partkey = b.l_partkey
LEFT JOIN names na ON na.p_partkey = a.l_partkey
LEFT JOIN names nb ON nb.p_partkey = b.l_partkey
GROUP BY 1, 2
HAVING count(*) >= 5
