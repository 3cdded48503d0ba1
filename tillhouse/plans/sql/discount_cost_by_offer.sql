-- uses: typed_lines, typed_options
SELECT offer, sum(uses)::BIGINT AS redemptions, count(*) AS orders,
       round(-coalesce(sum(given), 0), 2)::DOUBLE AS discount_amount,
       round(coalesce(sum(gross), 0), 2)::DOUBLE AS revenue_gross,
       discount_amount / nullif(revenue_gross, 0) AS discount_depth
FROM (SELECT order_id, nullif(lower(trim(option_name, ' ')), '') AS offer, count(*) AS uses,
             sum(amount) AS given
      FROM typed_options WHERE option_price < 0 GROUP BY ALL)
JOIN (SELECT order_id, sum(amount) AS gross FROM typed_lines GROUP BY ALL) USING (order_id)
GROUP BY offer
