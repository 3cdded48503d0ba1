-- uses: customer_day_measures, order_gaps
SELECT m.customer_id, m.dt, m.days_since_last_order, m.orders_30d, m.revenue_30d, m.orders_90d,
       m.revenue_90d, m.days_since_last_order >= 45 AS at_risk, mean_gap AS avg_days_between_orders,
       round(100 * (m.revenue_30d - earlier.revenue_30d)) / nullif(round(100 * earlier.revenue_30d), 0)
           AS spend_change_pct
FROM customer_day_measures AS m
JOIN (SELECT customer_id, avg(gap_days) AS mean_gap FROM order_gaps GROUP BY ALL) USING (customer_id)
LEFT JOIN customer_day_measures AS earlier
    ON earlier.customer_id = m.customer_id AND earlier.dt = m.dt - 30
QUALIFY m.dt = max(m.dt) OVER ()
