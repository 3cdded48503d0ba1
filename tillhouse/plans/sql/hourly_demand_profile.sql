-- uses: stored_orders
SELECT *, orders / sum(orders) OVER (PARTITION BY restaurant_id) AS order_share,
       orders = max(orders) OVER (PARTITION BY restaurant_id) AS is_peak
FROM (SELECT restaurant_id, isodow(order_ts)::INTEGER AS iso_weekday,
             hour(order_ts)::INTEGER AS utc_hour, count(*) AS orders,
             sum(revenue_net::DECIMAL(24, 6))::DOUBLE AS revenue_net
      FROM stored_orders WHERE restaurant_id IS NOT NULL AND order_ts IS NOT NULL GROUP BY ALL)
