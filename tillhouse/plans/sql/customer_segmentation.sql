-- uses: fct_customer_day_build
SELECT clv_band, rfm_segment, is_loyalty_member, count(*) AS customer_count
FROM fct_customer_day_build
JOIN (SELECT customer_id, coalesce(bool_or(is_loyalty_member), false) AS is_loyalty_member
      FROM order_history GROUP BY ALL) USING (customer_id)
WHERE dt = (SELECT max(dt) FROM fct_customer_day_build)
GROUP BY ALL
