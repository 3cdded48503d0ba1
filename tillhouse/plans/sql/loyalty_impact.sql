-- uses: exact_orders
SELECT is_loyalty_member, sum(net)::DOUBLE AS revenue_net, count(*) AS orders,
       sum(net)::DOUBLE / count(*) AS aov,
       count(*) FILTER (visit = 2) / count(*) FILTER (visit = 1) AS repeat_rate
FROM (SELECT *, row_number() OVER (PARTITION BY is_loyalty_member, customer_id) AS visit
      FROM exact_orders)
GROUP BY ALL
