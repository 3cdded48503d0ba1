-- uses: exact_orders, calendar_load
WITH trading AS (SELECT order_date, sum(revenue) AS revenue FROM exact_orders GROUP BY ALL),
holidays AS (
    SELECT calendar_date AS holiday_date, min(holiday_name) AS holiday_name
    FROM calendar_load WHERE is_holiday GROUP BY ALL),
ordinary AS (SELECT * FROM trading ANTI JOIN holidays ON holiday_date = order_date)
SELECT holiday_date, holiday_name, own.revenue::DOUBLE AS revenue_net,
       count(other.order_date) AS comparison_days, avg(other.revenue) AS usual_revenue,
       own.revenue::DOUBLE / nullif(avg(other.revenue), 0) AS lift
FROM holidays JOIN trading AS own ON own.order_date = holiday_date
LEFT JOIN ordinary AS other ON abs(other.order_date - holiday_date) IN (7, 14, 21, 28)
GROUP BY holiday_date, holiday_name, own.revenue
