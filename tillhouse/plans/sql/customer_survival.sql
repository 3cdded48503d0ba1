-- uses: customer_orders
WITH customers AS (
    SELECT coalesce(bool_or(is_loyalty_member), false) AS member,
           max(order_date) - min(order_date) AS tenure, max(today) - max(order_date) >= 45 AS gone
    FROM customer_orders GROUP BY customer_id),
steps AS (
    SELECT member AS is_loyalty_member, step.tenure::INTEGER AS tenure_days, count(*) AS exposed,
           count(*) FILTER (c.tenure = step.tenure AND gone) AS churned,
           count(*) FILTER (c.tenure = step.tenure AND NOT gone) AS censored
    FROM (SELECT DISTINCT member, tenure FROM customers) AS step JOIN customers AS c USING (member)
    WHERE c.tenure >= step.tenure GROUP BY member, step.tenure)
SELECT *, product(1 - churned / exposed)
              OVER (PARTITION BY is_loyalty_member ORDER BY tenure_days) AS survival
FROM steps
