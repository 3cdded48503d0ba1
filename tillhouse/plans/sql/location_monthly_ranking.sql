-- uses: exact_orders
WITH monthly AS (
    SELECT restaurant_id, month, round(sum(revenue), 2) AS revenue
    FROM exact_orders WHERE restaurant_id IS NOT NULL AND month IS NOT NULL GROUP BY ALL)
SELECT m.restaurant_id, m.month, m.revenue::DOUBLE AS revenue_net,
       (rank() OVER (PARTITION BY m.month ORDER BY m.revenue DESC))::INTEGER AS revenue_rank,
       m.revenue::DOUBLE / nullif(sum(m.revenue) OVER (PARTITION BY m.month), 0)::DOUBLE
           AS revenue_share,
       (m.revenue - a.revenue)::DOUBLE / nullif(a.revenue, 0)::DOUBLE AS growth_month,
       (m.revenue - b.revenue)::DOUBLE / nullif(b.revenue, 0)::DOUBLE AS growth_year
FROM monthly AS m
LEFT JOIN monthly AS a ON a.restaurant_id = m.restaurant_id AND a.month = m.month - INTERVAL 1 MONTH
LEFT JOIN monthly AS b ON b.restaurant_id = m.restaurant_id AND b.month = m.month - INTERVAL 1 YEAR
