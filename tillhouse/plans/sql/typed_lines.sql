-- Typed order lines, with their exact amount, ingest day and raw content.
SELECT * EXCLUDE (price, quantity), price AS item_price, quantity AS item_quantity,
       order_ts::DATE AS order_date, order_ts::DATE AS dt,
       try_cast(price AS DECIMAL(24, 6)) * quantity AS amount,
       nullif(lower(trim(item_name, ' ')), '') AS item
FROM (
SELECT order_id, lineitem_id, restaurant_id, user_id AS customer_id,
       CASE WHEN regexp_full_match(
                trim(creation_time_utc, ' '),
                '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)?)?')
            THEN try_cast(regexp_replace(trim(creation_time_utc), '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
                 - coalesce(try_cast(regexp_extract(creation_time_utc, '(?:\+|(-))(\d\d:\d\d) *$', 1)
                                     || regexp_extract(creation_time_utc, '[+-](\d\d:\d\d) *$', 1)
                                     || ':00' AS INTERVAL), INTERVAL 0 SECOND) END AS order_ts,
       CASE WHEN regexp_full_match(trim(item_price, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             AND isfinite(try_cast(item_price AS DOUBLE))
            THEN try_cast(item_price AS DOUBLE) + 0 END AS price,
       CASE WHEN regexp_full_match(trim(item_quantity, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN try_cast(trunc(try_cast(item_quantity AS DOUBLE)) AS INTEGER) END AS quantity,
       CASE WHEN lower(trim(is_loyalty, ' ')) IN ('true', 't', 'yes', 'y', '1') THEN true
            WHEN lower(trim(is_loyalty, ' ')) IN ('false', 'f', 'no', 'n', '0') THEN false END
           AS is_loyalty_member,
       item_category, item_name, app_name, currency, ingest_dt,
       [creation_time_utc, item_price, item_quantity, is_loyalty] AS raw_values
FROM order_items)
