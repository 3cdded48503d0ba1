-- uses: typed_options
SELECT order_id, lineitem_id, restaurant_id, option_name, amount::DOUBLE AS amount,
       l.ingest_dt AS line_ingest_dt, o.ingest_dt AS option_ingest_dt
FROM typed_options AS o JOIN order_items AS l USING (order_id, lineitem_id)
WHERE option_price < 0 AND abs(l.ingest_dt - o.ingest_dt) <= 3
