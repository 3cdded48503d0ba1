-- uses: all_customer_days
SELECT dt, rfm_segment, clv_band, count(*) AS customers,
       sum(orders_to_date)::BIGINT AS orders_to_date,
       sum(ltv_to_date::DECIMAL(18, 2))::DOUBLE AS ltv_to_date,
       sum(orders_30d)::BIGINT AS orders_30d, sum(revenue_30d::DECIMAL(18, 2))::DOUBLE AS revenue_30d,
       sum(orders_90d)::BIGINT AS orders_90d, sum(revenue_90d::DECIMAL(18, 2))::DOUBLE AS revenue_90d,
       avg(days_since_last_order) AS avg_days_since_last_order
FROM all_customer_days GROUP BY ALL
