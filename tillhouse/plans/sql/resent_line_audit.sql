SELECT order_id, lineitem_id, count(*) AS copies, count(DISTINCT content) AS versions,
       min(ingest_dt) AS first_ingest_dt, max(ingest_dt) AS last_ingest_dt,
       CASE WHEN versions = 1 THEN 'repeat'
            WHEN count(DISTINCT content) FILTER (is_latest) > 1 THEN 'conflict'
            ELSE 'correction' END AS kind
FROM (SELECT *, ingest_dt = max(ingest_dt) OVER (PARTITION BY order_id, lineitem_id) AS is_latest,
             [restaurant_id, user_id, creation_time_utc, item_price, item_quantity, is_loyalty,
              item_category, item_name, app_name, currency] AS content
      FROM order_items WHERE order_id IS NOT NULL AND lineitem_id IS NOT NULL)
GROUP BY order_id, lineitem_id HAVING count(*) > 1
