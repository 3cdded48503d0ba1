-- uses: customer_segmentation
SELECT CASE grouping(clv_band, rfm_segment) WHEN 1 THEN 'clv_band' WHEN 2 THEN 'rfm_segment'
            ELSE 'total' END AS series,
       coalesce(clv_band, rfm_segment) AS label, is_loyalty_member,
       coalesce(sum(customer_count), 0)::BIGINT AS customer_count
FROM customer_segmentation
GROUP BY GROUPING SETS ((clv_band, is_loyalty_member), (rfm_segment, is_loyalty_member), ())
