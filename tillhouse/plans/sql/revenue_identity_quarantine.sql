-- uses: exact_orders
SELECT order_id, restaurant_id, dt, revenue_gross, option_net, revenue_net,
       round(gross + extras, 2)::DOUBLE AS expected_net,
       round(net - gross - extras, 2)::DOUBLE AS difference
FROM exact_orders
WHERE abs(net - gross - extras) >= 0.005 OR (net IS NULL) <> (gross + extras IS NULL)
