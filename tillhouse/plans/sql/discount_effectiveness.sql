-- uses: exact_orders
SELECT has_discount, sum(gross)::DOUBLE AS revenue_gross, sum(net)::DOUBLE AS revenue_net,
       count(*) AS orders, sum(net)::DOUBLE / nullif(sum(gross), 0)::DOUBLE AS net_to_gross_ratio
FROM exact_orders GROUP BY ALL
