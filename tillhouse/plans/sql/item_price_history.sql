-- uses: typed_lines
WITH daily AS (
    SELECT restaurant_id, item, order_date, item_price FROM typed_lines
    WHERE item IS NOT NULL AND restaurant_id IS NOT NULL AND order_date IS NOT NULL AND item_price > 0
    GROUP BY restaurant_id, item, order_date, item_price
    QUALIFY row_number() OVER (PARTITION BY restaurant_id, item, order_date
                               ORDER BY count(*) DESC, item_price) = 1),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY restaurant_id, item ORDER BY order_date)
              - row_number() OVER (PARTITION BY restaurant_id, item, item_price ORDER BY order_date)
              AS island
    FROM daily)
SELECT restaurant_id, item, min(order_date) AS valid_from,
       lead(valid_from) OVER (PARTITION BY restaurant_id, item ORDER BY valid_from) AS valid_to,
       item_price, count(*) AS selling_days
FROM islands GROUP BY restaurant_id, item, item_price, island
