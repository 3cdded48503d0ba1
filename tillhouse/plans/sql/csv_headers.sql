-- Each CSV file's header as given and as normalised, and the names it must have.
-- uses: csv_lines
SELECT dataset, ingest_dt, file_name, fields AS given,
       list_transform(fields, lambda f: replace(lower(trim(f, ' ')), ' ', '_')) AS names,
       if(dataset = 'order_items',
          ['order_id', 'lineitem_id', 'restaurant_id', 'user_id', 'creation_time_utc', 'item_price',
           'item_quantity'],
          ['order_id', 'lineitem_id', 'option_price', 'option_quantity']) AS required
FROM csv_lines WHERE is_header
