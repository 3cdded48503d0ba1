-- uses: typed_lines
SELECT restaurant_id, date_trunc('hour', order_ts) AS hour_start, count(*) AS line_count,
       coalesce(sum(item_quantity), 0)::BIGINT AS units,
       round(coalesce(sum(amount), 0), 2)::DOUBLE AS revenue_gross
FROM typed_lines WHERE order_ts IS NOT NULL GROUP BY ALL
