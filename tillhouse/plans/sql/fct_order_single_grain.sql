-- uses: typed_lines, typed_options
SELECT order_id, customer_id, restaurant_id, order_ts, order_date,
       gross::DOUBLE AS revenue_gross,
       coalesce(net, 0)::DOUBLE AS option_net,
       (gross + coalesce(net, 0))::DOUBLE AS revenue_net,
       total_items, coalesce(discounted, false) AS has_discount, is_loyalty_member,
       order_date AS dt
FROM (SELECT order_id, min(customer_id) AS customer_id, min(restaurant_id) AS restaurant_id,
             max(order_ts) AS order_ts, min(order_ts)::DATE AS order_date, sum(amount) AS gross,
             sum(item_quantity)::BIGINT AS total_items, max(is_loyalty_member) AS is_loyalty_member
      FROM typed_lines WHERE order_id IS NOT NULL GROUP BY order_id)
LEFT JOIN (SELECT order_id, sum(amount) AS net, bool_or(option_price < 0) AS discounted
           FROM typed_options GROUP BY ALL) USING (order_id)
