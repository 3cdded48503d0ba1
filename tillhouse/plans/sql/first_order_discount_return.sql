-- uses: customer_orders
WITH aged AS (
    SELECT *, min(order_date) OVER (PARTITION BY customer_id) AS first_day,
           order_date - first_day AS age
    FROM customer_orders)
SELECT cohort_month, started_with_discount, count(*) AS customers,
       count(*) FILTER (came_back) AS returned, avg(came_back::INTEGER) AS return_rate,
       avg(later) AS later_revenue_per_customer
FROM (SELECT customer_id, date_trunc('month', first_day)::DATE AS cohort_month,
             coalesce(bool_or(age = 0 AND has_discount), false) AS started_with_discount,
             bool_or(age BETWEEN 1 AND 90) AS came_back,
             sum(if(age BETWEEN 1 AND 90, revenue, 0)) AS later
      FROM aged WHERE first_day <= today - 90 GROUP BY ALL)
GROUP BY ALL
