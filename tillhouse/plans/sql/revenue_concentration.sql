-- uses: exact_orders
WITH placed AS (
    SELECT round(sum(revenue), 2) AS worth,
           ceil(100 * row_number() OVER (ORDER BY worth DESC, customer_id) / count(*) OVER ())::INTEGER
               AS top_percent
    FROM exact_orders WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT top_percent, count(*) AS customers, sum(worth)::DOUBLE AS revenue_net,
       min(worth)::DOUBLE AS min_value,
       (sum(sum(worth)) OVER (ORDER BY top_percent))::DOUBLE
           / nullif(sum(sum(worth)) OVER (), 0)::DOUBLE AS cumulative_share
FROM placed GROUP BY top_percent
