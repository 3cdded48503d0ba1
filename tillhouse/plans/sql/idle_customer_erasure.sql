-- uses: typed_lines, fct_customer_day_build
WITH stored AS (
    SELECT 'fct_order' AS table_name, dt, customer_id, order_date FROM order_history
    UNION ALL SELECT 'silver_order_items', dt, customer_id, order_date FROM typed_lines
    UNION ALL SELECT 'fct_customer_day', dt, customer_id, NULL FROM fct_customer_day_build),
judged AS (
    SELECT *, customer_id IS NOT NULL AND coalesce(
        max(order_date) OVER (PARTITION BY customer_id) <= (SELECT max(ingest_dt) - 365 FROM order_items),
        false) AS due
    FROM stored)
SELECT table_name, dt, count(*) FILTER (due) AS erased_rows,
       count(*) FILTER (NOT due OR table_name <> 'fct_customer_day') AS row_count,
       count(DISTINCT customer_id) FILTER (NOT due) AS customers
FROM judged GROUP BY ALL
