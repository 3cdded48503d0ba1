-- uses: location_days
SELECT restaurant_id, sales_date, orders, round(revenue, 2)::DOUBLE AS revenue_net,
       round(sum(revenue) OVER (series ROWS 6 PRECEDING), 2)::DOUBLE AS revenue_7d,
       round(sum(revenue) OVER (series ROWS 27 PRECEDING), 2)::DOUBLE AS revenue_28d,
       round(sum(revenue) OVER (PARTITION BY restaurant_id, year(sales_date) ORDER BY sales_date),
             2)::DOUBLE AS revenue_ytd
FROM location_days WINDOW series AS (PARTITION BY restaurant_id ORDER BY sales_date)
