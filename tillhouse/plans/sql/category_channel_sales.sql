-- uses: typed_lines
SELECT * EXCLUDE (gross), gross::DOUBLE AS revenue_gross,
       gross::DOUBLE / nullif(sum(gross) OVER (PARTITION BY month), 0)::DOUBLE AS month_share
FROM (SELECT date_trunc('month', order_date)::DATE AS month,
             nullif(lower(trim(item_category, ' ')), '') AS category,
             nullif(lower(trim(app_name, ' ')), '') AS channel,
             count(DISTINCT order_id) AS orders, coalesce(sum(item_quantity), 0)::BIGINT AS units,
             round(coalesce(sum(amount), 0), 2) AS gross
      FROM typed_lines GROUP BY ALL)
