-- uses: exact_orders
SELECT order_id, count(*) AS fact_rows, count(DISTINCT o) AS distinct_rows,
       count(DISTINCT [order_date]) AS order_dates, count(DISTINCT [is_loyalty_member]) AS loyalty_values,
       sum(extras)::DOUBLE - avg(extras) AS option_net_excess
FROM exact_orders AS o WHERE order_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
