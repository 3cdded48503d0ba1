-- uses: exact_orders
SELECT month, sum(net)::DOUBLE AS revenue_net, count(*) AS orders, sum(net)::DOUBLE / count(*) AS aov
FROM exact_orders GROUP BY ALL ORDER BY month NULLS LAST
