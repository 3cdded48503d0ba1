-- uses: silver_order_items, silver_order_item_options, fct_customer_day_build
SELECT table_name, dt, count(*) AS row_count
FROM (SELECT 'silver_order_items' AS table_name, dt FROM silver_order_items
      UNION ALL SELECT 'silver_order_item_options', dt FROM silver_order_item_options
      UNION ALL SELECT 'fct_order', dt FROM order_history
      UNION ALL SELECT 'fct_customer_day', dt FROM fct_customer_day_build)
GROUP BY ALL
