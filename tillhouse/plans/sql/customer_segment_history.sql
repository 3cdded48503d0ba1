-- uses: all_customer_days, customer_orders
WITH starts AS (
    SELECT customer_id, dt AS valid_from, rfm_segment, clv_band FROM all_customer_days
    QUALIFY [rfm_segment, clv_band] IS DISTINCT FROM
            lag([rfm_segment, clv_band]) OVER (PARTITION BY customer_id ORDER BY dt)),
periods AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to FROM starts)
SELECT p.customer_id, valid_from, valid_to, rfm_segment, clv_band, count(order_date) AS orders,
       round(coalesce(sum(revenue), 0), 2)::DOUBLE AS revenue_net
FROM periods p LEFT JOIN customer_orders o
    ON o.customer_id = p.customer_id
   AND order_date - 1 >= valid_from AND order_date - 1 < coalesce(valid_to, DATE '9999-12-31')
GROUP BY ALL
