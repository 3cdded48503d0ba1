-- uses: csv_named_fields
SELECT field['order_id'] AS order_id, field['lineitem_id'] AS lineitem_id,
       field['restaurant_id'] AS restaurant_id, field['user_id'] AS user_id,
       field['creation_time_utc'] AS creation_time_utc, field['item_price'] AS item_price,
       field['item_quantity'] AS item_quantity,
       field[if('is_loyalty_member' IN present, 'is_loyalty_member', 'is_loyalty')] AS is_loyalty,
       field['item_category'] AS item_category, field['item_name'] AS item_name,
       field['app_name'] AS app_name, field['currency'] AS currency, ingest_dt
FROM csv_named_fields WHERE dataset = 'order_items' AND NOT exact
