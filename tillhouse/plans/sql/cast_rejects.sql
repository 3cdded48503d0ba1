-- uses: typed_lines, typed_options
SELECT dataset, ingest_dt, column_name, count(*) AS row_count,
       count(*) FILTER (raw IS NULL) AS missing, count(*) FILTER (raw IS NOT NULL AND lost) AS rejected
FROM (SELECT 'order_items' AS dataset, ingest_dt, unnest(raw_values) AS raw,
             unnest(['creation_time_utc', 'item_price', 'item_quantity', 'is_loyalty']) AS column_name,
             unnest([order_ts IS NULL, item_price IS NULL, item_quantity IS NULL,
                     is_loyalty_member IS NULL]) AS lost
      FROM typed_lines
      UNION ALL
      SELECT 'order_item_options', ingest_dt, unnest(raw_values),
             unnest(['option_price', 'option_quantity']),
             unnest([option_price IS NULL, option_quantity IS NULL])
      FROM typed_options)
GROUP BY ALL
