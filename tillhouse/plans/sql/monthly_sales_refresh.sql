-- uses: fct_order_upsert
SELECT restaurant_id, date_trunc('month', order_date)::DATE AS month,
       sum(revenue_net::DECIMAL(24, 6))::DOUBLE AS revenue_net, count(*) AS orders,
       sum(revenue_net::DECIMAL(24, 6))::DOUBLE / count(*) AS aov
FROM fct_order_upsert GROUP BY ALL
