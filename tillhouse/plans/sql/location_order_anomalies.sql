-- uses: location_days
SELECT restaurant_id, sales_date, orders, median(orders) OVER earlier AS usual_orders,
       (orders - usual_orders) / sqrt(greatest(usual_orders, 1)) AS deviation
FROM location_days
WINDOW earlier AS (PARTITION BY restaurant_id, isodow(sales_date) ORDER BY sales_date
                   ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier = 8 AND abs(deviation) > 3
