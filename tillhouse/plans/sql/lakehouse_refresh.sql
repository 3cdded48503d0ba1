-- uses: fct_order_build
WITH facts AS (SELECT *, revenue_net::DECIMAL(24, 6) AS revenue FROM fct_order_build),
customers AS (
    SELECT customer_id, min(order_date) AS first_date, max(max(order_date)) OVER () AS today,
           today - max(order_date) AS idle, count(order_date) AS visits,
           round(coalesce(sum(revenue) FILTER (order_date IS NOT NULL), 0), 2) AS spend,
           coalesce(bool_or(is_loyalty_member), false) AS member
    FROM facts WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(order_date) > 0),
-- A value lies above a cut point exactly if at least that share of customers lies below it.
scores AS (
    SELECT member, count(*) OVER () AS n,
           5 - 5 * (rank() OVER (ORDER BY idle) - 1) // n AS r,
           1 + 5 * (rank() OVER (ORDER BY visits) - 1) // n AS f,
           10 * (rank() OVER (ORDER BY spend) - 1) // n AS tenths, 1 + tenths // 2 AS m
    FROM customers),
segments AS (
    SELECT DISTINCT member, tenths >= 8, tenths >= 5,
           CASE WHEN r >= 4 AND f >= 4 AND m >= 4 THEN 'Champions' WHEN r >= 3 AND f >= 4 THEN 'Loyal'
                WHEN r >= 4 AND f <= 2 THEN 'New' WHEN r <= 2 AND f >= 3 THEN 'At Risk'
                WHEN r <= 2 AND f <= 2 THEN 'Lost' ELSE 'Potential' END
    FROM scores)
SELECT 'fct_order' AS object_name, count(*) AS row_count, sum(revenue)::DOUBLE AS revenue_net FROM facts
UNION ALL SELECT 'silver_order_items', count(*), NULL FROM order_items
UNION ALL SELECT 'silver_order_item_options', count(*), NULL FROM order_item_options
UNION ALL SELECT 'fct_customer_day', count(*) + count(*) FILTER (first_date <= today - 30), NULL
          FROM customers
UNION ALL SELECT 'customer_segmentation', count(*), NULL FROM segments
UNION ALL SELECT 'churn_indicators', count(*), NULL FROM customers
UNION ALL SELECT 'sales_trends_monthly', count(DISTINCT [date_trunc('month', order_date)]), sum(revenue)
          FROM facts
UNION ALL SELECT 'loyalty_impact', count(DISTINCT [is_loyalty_member]), sum(revenue) FROM facts
UNION ALL SELECT 'location_performance', count(DISTINCT [restaurant_id]), sum(revenue) FROM facts
UNION ALL SELECT 'discount_effectiveness', count(DISTINCT has_discount), sum(revenue) FROM facts
UNION ALL SELECT 'location_retention', count(DISTINCT restaurant_id), NULL FROM facts
