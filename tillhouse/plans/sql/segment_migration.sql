-- uses: fct_customer_day_build
SELECT earlier.rfm_segment AS from_segment, later.rfm_segment AS to_segment, count(*) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY earlier.rfm_segment) AS share_of_from,
       sum(later.revenue_30d::DECIMAL(18, 2))::DOUBLE AS revenue_30d
FROM fct_customer_day_build AS later
LEFT JOIN fct_customer_day_build AS earlier
    ON earlier.customer_id = later.customer_id AND earlier.dt = later.dt - 30
WHERE later.dt = (SELECT max(dt) FROM fct_customer_day_build)
GROUP BY earlier.rfm_segment, later.rfm_segment
