-- uses: exact_orders
SELECT restaurant_id, sum(net)::DOUBLE AS revenue_net, count(*) AS orders,
       sum(net)::DOUBLE / count(*) AS aov
FROM exact_orders GROUP BY ALL ORDER BY sum(net) DESC NULLS LAST, restaurant_id NULLS LAST
