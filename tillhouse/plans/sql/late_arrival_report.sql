-- uses: typed_lines
SELECT order_date, count(*) AS line_count, count(*) FILTER (ingest_dt > order_date) AS late_lines,
       count(*) FILTER (ingest_dt < order_date) AS early_lines,
       max(ingest_dt - order_date)::INTEGER AS max_delay_days, count(DISTINCT ingest_dt) AS ingest_days,
       count(*) FILTER (ingest_dt < last_day) AS displaced_lines
FROM (SELECT *, max(ingest_dt) OVER (PARTITION BY order_date) AS last_day
      FROM typed_lines WHERE order_date IS NOT NULL)
GROUP BY order_date
