-- uses: customer_orders, history_days
WITH members AS (SELECT customer_id, min(month) AS cohort_month FROM customer_orders GROUP BY ALL),
cells AS (
    SELECT cohort_month, months.month, count(DISTINCT members.customer_id) AS cohort_size,
           count(DISTINCT o.customer_id) AS active_customers, coalesce(sum(revenue), 0) AS revenue
    FROM members
    JOIN (SELECT DISTINCT date_trunc('month', day)::DATE AS month FROM history_days) AS months
        ON months.month >= cohort_month
    LEFT JOIN customer_orders AS o ON o.customer_id = members.customer_id AND o.month = months.month
    GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_since, cohort_size,
       active_customers, active_customers / cohort_size AS retention_rate,
       revenue::DOUBLE AS revenue_net,
       (sum(revenue) OVER (PARTITION BY cohort_month ORDER BY month))::DOUBLE / cohort_size
           AS cumulative_ltv
FROM cells
