-- uses: typed_lines, typed_options
SELECT order_id, lineitem_id, option_price, option_quantity, option_name, option_group_name,
       coalesce((SELECT min(order_date) FROM typed_lines AS l
                 WHERE l.order_id = o.order_id AND l.lineitem_id = o.lineitem_id), ingest_dt) AS dt
FROM typed_options AS o
