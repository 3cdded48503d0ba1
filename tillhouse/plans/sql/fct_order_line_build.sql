-- uses: typed_lines, typed_options
SELECT order_id, lineitem_id, order_date, item_name, units, gross::DOUBLE AS revenue_gross,
       coalesce(option_rows, 0) AS option_rows, coalesce(net, 0)::DOUBLE AS option_net,
       (gross + coalesce(net, 0))::DOUBLE AS revenue_net, coalesce(discounted, false) AS has_discount
FROM (SELECT order_id, lineitem_id, min(order_date) AS order_date, min(item_name) AS item_name,
             sum(item_quantity)::BIGINT AS units, sum(amount) AS gross
      FROM typed_lines WHERE order_id IS NOT NULL AND lineitem_id IS NOT NULL GROUP BY ALL)
LEFT JOIN (SELECT order_id, lineitem_id, count(*) AS option_rows, sum(amount) AS net,
                  bool_or(option_price < 0) AS discounted
           FROM typed_options GROUP BY ALL) USING (order_id, lineitem_id)
