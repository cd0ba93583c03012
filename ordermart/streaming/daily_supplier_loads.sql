-- Lines and net value loaded per supplier per day, exact copies once.
SELECT CAST(loaded_at AS DATE) AS load_day, l_suppkey, count(*) AS lines,
       CAST(sum(round(l_extendedprice * (1 - l_discount), 2)) AS DECIMAL(22, 2)) AS net_value
FROM (SELECT DISTINCT * FROM order_lines) GROUP BY ALL
