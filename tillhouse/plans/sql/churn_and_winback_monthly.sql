-- uses: customer_orders, history_days
WITH visits AS (SELECT DISTINCT customer_id, order_date, today FROM customer_orders),
lapses AS (
    SELECT customer_id, order_date + 45 AS day FROM visits AS v
    WHERE order_date + 45 <= today
      AND NOT EXISTS (FROM visits AS o WHERE o.customer_id = v.customer_id
                      AND o.order_date BETWEEN v.order_date + 1 AND v.order_date + 45)),
happenings AS (
    SELECT 'new' AS kind, min(order_date) AS day FROM visits GROUP BY customer_id
    UNION ALL SELECT 'lapse', day FROM lapses
    UNION ALL SELECT 'winback', min(order_date) FROM lapses JOIN visits USING (customer_id)
              WHERE order_date > day GROUP BY customer_id, day)
SELECT *, (sum(new_customers + winbacks - lapses) OVER (ORDER BY month))::BIGINT AS active_at_end
FROM (SELECT date_trunc('month', day)::DATE AS month, count(*) FILTER (kind = 'new') AS new_customers,
             count(*) FILTER (kind = 'lapse') AS lapses, count(*) FILTER (kind = 'winback') AS winbacks
      FROM history_days LEFT JOIN happenings USING (day) GROUP BY ALL)
