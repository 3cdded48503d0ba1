-- uses: customer_orders
WITH known AS (
    SELECT customer_id, min(eve - order_date) AS idle, count(*) AS visits, round(sum(revenue), 2) AS spend,
           round(sum(if(order_date > eve - 90, revenue, 0)), 2)::DOUBLE AS recent
    FROM customer_orders JOIN (SELECT min(assigned_date) - 1 AS eve FROM discount_trial) ON order_date <= eve
    GROUP BY ALL),
-- A value lies above a cut point exactly if at least that share of customers lies below it.
scores AS (
    SELECT customer_id, recent, count(*) OVER () AS n,
           5 - 5 * (rank() OVER (ORDER BY idle) - 1) // n AS r,
           1 + 5 * (rank() OVER (ORDER BY visits) - 1) // n AS f,
           1 + 5 * (rank() OVER (ORDER BY spend) - 1) // n AS m
    FROM known),
tosses AS (
    SELECT assigned_date, offered, revenue_net AS y, coalesce(recent, 0) AS x,
           CASE WHEN n IS NULL THEN 'Unknown' WHEN r >= 4 AND f >= 4 AND m >= 4 THEN 'Champions'
                WHEN r >= 3 AND f >= 4 THEN 'Loyal' WHEN r >= 4 AND f <= 2 THEN 'New'
                WHEN r <= 2 AND f >= 3 THEN 'At Risk' WHEN r <= 2 AND f <= 2 THEN 'Lost'
                ELSE 'Potential' END AS own_segment
    FROM (SELECT DISTINCT * FROM discount_trial WHERE offered IS NOT NULL AND revenue_net IS NOT NULL)
    LEFT JOIN scores USING (customer_id)),
slopes AS (SELECT assigned_date, if(min(x) = max(x), 0, regr_slope(y, x)) AS b FROM tosses GROUP BY ALL),
arms AS (
    SELECT assigned_date, segment, offered, count(*) AS n, avg(y) AS mean, var_samp(y) / count(*) AS spread,
           avg(y - b * x) AS adjusted_mean, var_samp(y - b * x) / count(*) AS adjusted_spread
    FROM (SELECT *, unnest([own_segment, 'All']) AS segment FROM tosses) JOIN slopes USING (assigned_date)
    GROUP BY ALL)
SELECT assigned_date, segment, coalesce(o.n, 0) AS offered_count, coalesce(c.n, 0) AS control_count,
       o.mean - c.mean AS effect, sqrt(o.spread + c.spread) AS standard_error,
       o.adjusted_mean - c.adjusted_mean AS adjusted_effect,
       sqrt(o.adjusted_spread + c.adjusted_spread) AS adjusted_error
FROM (FROM arms WHERE offered) o FULL JOIN (FROM arms WHERE NOT offered) c USING (assigned_date, segment)
