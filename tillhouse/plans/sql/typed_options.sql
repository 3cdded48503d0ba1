-- Typed options, with their exact amount and raw content.
SELECT * EXCLUDE (price, quantity), price AS option_price, quantity AS option_quantity,
       try_cast(price AS DECIMAL(24, 6)) * quantity AS amount
FROM (
SELECT order_id, lineitem_id,
       CASE WHEN regexp_full_match(trim(option_price, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             AND isfinite(try_cast(option_price AS DOUBLE))
            THEN try_cast(option_price AS DOUBLE) + 0 END AS price,
       CASE WHEN regexp_full_match(trim(option_quantity, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN try_cast(trunc(try_cast(option_quantity AS DOUBLE)) AS INTEGER) END AS quantity,
       option_name, option_group_name, ingest_dt, [option_price, option_quantity] AS raw_values
FROM order_item_options)
