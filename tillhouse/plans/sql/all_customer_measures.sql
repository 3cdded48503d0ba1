-- The measures of every customer on every day of the history.
-- uses: customer_orders, history_days
SELECT customer_id,
       count(*)::INTEGER AS orders_to_date,
       round(sum(revenue), 2)::DOUBLE AS ltv_to_date,
       ltv_to_date / orders_to_date AS aov_to_date,
       count(*) FILTER (order_date > day - 30)::INTEGER AS orders_30d,
       round(sum(if(order_date > day - 30, revenue, 0)), 2)::DOUBLE AS revenue_30d,
       count(*) FILTER (order_date > day - 90)::INTEGER AS orders_90d,
       round(sum(if(order_date > day - 90, revenue, 0)), 2)::DOUBLE AS revenue_90d,
       (day - max(order_date))::INTEGER AS days_since_last_order,
       day AS dt
FROM customer_orders JOIN history_days ON order_date <= day
GROUP BY customer_id, day
