-- uses: current_lines, current_options
SELECT order_id, customer_id, restaurant_id, order_ts, order_date,
       gross::DOUBLE AS revenue_gross,
       coalesce(net, 0)::DOUBLE AS option_net,
       (gross + coalesce(net, 0))::DOUBLE AS revenue_net,
       total_items, coalesce(discounted, false) AS has_discount, is_loyalty_member,
       order_date AS dt
FROM (SELECT order_id, customer_id, restaurant_id, order_date, is_loyalty_member,
             max(order_ts) AS order_ts, sum(amount) AS gross,
             sum(item_quantity)::BIGINT AS total_items
      FROM current_lines GROUP BY ALL)
LEFT JOIN (SELECT order_id, sum(amount) AS net, bool_or(option_price < 0) AS discounted
           FROM current_options GROUP BY ALL) USING (order_id)
