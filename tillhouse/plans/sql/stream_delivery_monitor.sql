-- uses: typed_lines
SELECT ingest_dt, app_name, count(*) AS line_count,
       count(*) FILTER (order_id IS NULL OR lineitem_id IS NULL) AS keyless_lines,
       count(*) FILTER (order_ts IS NULL) AS undated_lines,
       count(*) FILTER (item_price IS NULL OR item_quantity IS NULL) AS unpriced_lines,
       count(*) FILTER (order_date < ingest_dt) AS late_lines
FROM typed_lines GROUP BY ALL
