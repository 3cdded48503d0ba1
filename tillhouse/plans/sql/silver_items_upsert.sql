-- uses: current_lines
SELECT order_id, lineitem_id, restaurant_id, customer_id, order_ts, order_date, item_price,
       item_quantity, is_loyalty_member, item_category, item_name, app_name, currency, dt, ingest_dt
FROM current_lines
