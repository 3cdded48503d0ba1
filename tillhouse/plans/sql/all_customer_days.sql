-- The scored snapshot of every day of the history.
-- uses: all_customer_measures
WITH standing AS (
    SELECT *, count(*) OVER (PARTITION BY dt) AS n,
           rank() OVER (PARTITION BY dt ORDER BY days_since_last_order) - 1 AS fresher,
           rank() OVER (PARTITION BY dt ORDER BY orders_to_date) - 1 AS rarer,
           rank() OVER (PARTITION BY dt ORDER BY ltv_to_date) - 1 AS poorer
    FROM all_customer_measures)
-- A value lies above a cut point exactly if at least that share of customers lies below it.
SELECT * EXCLUDE (n, fresher, rarer, poorer, dt),
       (5 - 5 * fresher // n)::INTEGER AS r,
       (1 + 5 * rarer // n)::INTEGER AS f,
       (1 + 5 * poorer // n)::INTEGER AS m,
       CASE WHEN r >= 4 AND f >= 4 AND m >= 4 THEN 'Champions' WHEN r >= 3 AND f >= 4 THEN 'Loyal'
            WHEN r >= 4 AND f <= 2 THEN 'New' WHEN r <= 2 AND f >= 3 THEN 'At Risk'
            WHEN r <= 2 AND f <= 2 THEN 'Lost' ELSE 'Potential' END AS rfm_segment,
       CASE WHEN 5 * poorer >= 4 * n THEN 'High' WHEN 2 * poorer >= n THEN 'Medium' ELSE 'Low' END
           AS clv_band,
       dt
FROM standing
