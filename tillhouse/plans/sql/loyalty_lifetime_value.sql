-- uses: exact_orders
SELECT member AS is_loyalty_member, count(*) AS customers, sum(visits)::BIGINT AS orders,
       sum(worth)::DOUBLE AS revenue_net, sum(worth)::DOUBLE / sum(visits) AS aov,
       avg(worth) AS mean_ltv, median(worth::DOUBLE) AS median_ltv
FROM (SELECT coalesce(bool_or(is_loyalty_member), false) AS member, count(*) AS visits,
             sum(revenue) AS worth
      FROM exact_orders WHERE customer_id IS NOT NULL GROUP BY customer_id)
GROUP BY ALL
