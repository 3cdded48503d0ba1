-- uses: customer_orders
WITH joiners AS (
    SELECT customer_id, min(order_date) FILTER (is_loyalty_member) AS joined
    FROM customer_orders GROUP BY ALL HAVING min(order_date) < joined AND joined <= max(today) - 90)
SELECT date_trunc('month', joined)::DATE AS join_month, count(DISTINCT customer_id) AS members,
       count(*) FILTER (joined - order_date BETWEEN 1 AND 90) AS orders_before,
       count(*) FILTER (order_date - joined BETWEEN 1 AND 90) AS orders_after,
       sum(if(joined - order_date BETWEEN 1 AND 90, revenue, 0))::DOUBLE AS revenue_before,
       sum(if(order_date - joined BETWEEN 1 AND 90, revenue, 0))::DOUBLE AS revenue_after
FROM joiners JOIN customer_orders USING (customer_id) GROUP BY ALL
