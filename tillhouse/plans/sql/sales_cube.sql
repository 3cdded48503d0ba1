-- uses: exact_orders
SELECT grouping(month, restaurant_id, is_loyalty_member, has_discount)::INTEGER AS rolled_up,
       month, restaurant_id, is_loyalty_member, has_discount, count(*) AS orders,
       count(DISTINCT customer_id) AS customers, sum(gross)::DOUBLE AS revenue_gross,
       sum(net)::DOUBLE AS revenue_net, sum(net)::DOUBLE / count(*) AS aov
FROM exact_orders
GROUP BY CUBE (month, restaurant_id, is_loyalty_member, has_discount) HAVING count(*) > 0
