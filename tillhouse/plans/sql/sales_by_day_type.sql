-- uses: exact_orders, calendar_load
SELECT month, coalesce(kind, 'unknown') AS day_type, count(DISTINCT order_date) AS trading_days,
       count(*) AS orders, sum(net)::DOUBLE AS revenue_net, sum(net)::DOUBLE / count(*) AS aov,
       sum(net)::DOUBLE / count(DISTINCT order_date) AS revenue_per_day
FROM exact_orders
LEFT JOIN (SELECT calendar_date,
                  CASE WHEN bool_or(is_holiday) THEN 'holiday' WHEN bool_or(is_weekend) THEN 'weekend'
                       ELSE 'weekday' END AS kind
           FROM calendar_load GROUP BY ALL) ON calendar_date = order_date
WHERE order_date IS NOT NULL GROUP BY ALL
