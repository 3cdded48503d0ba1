-- The order facts of each accepted CSV day, once with strict headers and once with tolerant ones.
-- uses: csv_named_fields
WITH raw AS (
    SELECT exact, dataset, ingest_dt, field['order_id'] AS order_id,
           field['restaurant_id'] AS restaurant_id, field['user_id'] AS customer_id,
           field['creation_time_utc'] AS creation_time_utc,
           field[if(dataset = 'order_items', 'item_price', 'option_price')] AS price_text,
           field[if(dataset = 'order_items', 'item_quantity', 'option_quantity')] AS quantity_text,
           field[if(exact OR 'is_loyalty_member' IN present, 'is_loyalty_member', 'is_loyalty')]
               AS is_loyalty
    FROM csv_named_fields),
typed AS (
SELECT *,
       CASE WHEN regexp_full_match(
                trim(creation_time_utc, ' '),
                '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)?)?')
            THEN try_cast(regexp_replace(trim(creation_time_utc), '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
                 - coalesce(try_cast(regexp_extract(creation_time_utc, '(?:\+|(-))(\d\d:\d\d) *$', 1)
                                     || regexp_extract(creation_time_utc, '[+-](\d\d:\d\d) *$', 1)
                                     || ':00' AS INTERVAL), INTERVAL 0 SECOND) END AS order_ts,
       order_ts::DATE AS order_date,
       CASE WHEN regexp_full_match(trim(price_text, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             AND isfinite(try_cast(price_text AS DOUBLE))
            THEN try_cast(price_text AS DOUBLE) + 0 END AS option_price,
       CASE WHEN regexp_full_match(trim(quantity_text, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN try_cast(trunc(try_cast(quantity_text AS DOUBLE)) AS INTEGER) END AS item_quantity,
       CASE WHEN lower(trim(is_loyalty, ' ')) IN ('true', 't', 'yes', 'y', '1') THEN true
            WHEN lower(trim(is_loyalty, ' ')) IN ('false', 'f', 'no', 'n', '0') THEN false END
           AS is_loyalty_member,
       try_cast(option_price AS DECIMAL(24, 6)) * item_quantity AS amount
FROM raw)
SELECT exact, ingest_dt, order_id, customer_id, restaurant_id, order_ts, order_date,
       gross::DOUBLE AS revenue_gross,
       coalesce(net, 0)::DOUBLE AS option_net,
       (gross + coalesce(net, 0))::DOUBLE AS revenue_net,
       total_items, coalesce(discounted, false) AS has_discount, is_loyalty_member,
       order_date AS dt
FROM (SELECT exact, ingest_dt, order_id, customer_id, restaurant_id, order_date, is_loyalty_member,
             max(order_ts) AS order_ts, sum(amount) AS gross,
             sum(item_quantity)::BIGINT AS total_items
      FROM typed WHERE dataset = 'order_items' GROUP BY ALL)
LEFT JOIN (SELECT exact, ingest_dt, order_id, sum(amount) AS net, bool_or(option_price < 0) AS discounted
           FROM typed WHERE dataset = 'order_item_options' GROUP BY ALL) USING (exact, ingest_dt, order_id)
