-- uses: typed_options
SELECT * FROM (
    SELECT order_id, lineitem_id, option_name, ingest_dt, amount::DOUBLE AS amount,
           CASE WHEN NOT EXISTS (FROM order_items AS l WHERE l.order_id = o.order_id) THEN 'no_order'
                WHEN NOT EXISTS (FROM order_items AS l WHERE l.order_id = o.order_id
                                 AND l.lineitem_id = o.lineitem_id) THEN 'no_line'
                WHEN NOT EXISTS (FROM order_items AS l WHERE l.order_id = o.order_id
                                 AND l.ingest_dt = o.ingest_dt) THEN 'other_day' END AS reason
    FROM typed_options AS o)
WHERE reason IS NOT NULL
