WITH cells AS (
    SELECT frame_name, unnest(['revenue_gross', 'option_net', 'revenue_net']) AS column_name,
           unnest([revenue_gross, option_net, revenue_net]) AS amount
    FROM revenue_frames),
limits AS (
    SELECT column_name, count(*) AS size, count(*) - count(amount) AS gaps,
           min(amount) AS low, max(amount) AS high
    FROM cells WHERE frame_name = 'baseline' GROUP BY ALL),
checks AS (
    SELECT frame_name, 'row_count' AS check_name, NULL AS column_name, count(*) AS observed,
           observed = (SELECT count(*) FROM revenue_frames WHERE frame_name = 'baseline') AS passed
    FROM revenue_frames GROUP BY frame_name
    UNION ALL
    SELECT frame_name, 'nulls', column_name, count(*) - count(amount) AS observed,
           observed * coalesce(max(size), 1) <= coalesce(max(gaps), 0) * count(*)
    FROM cells LEFT JOIN limits USING (column_name) GROUP BY frame_name, column_name
    UNION ALL
    SELECT frame_name, 'range', column_name, count(*) FILTER (amount < low OR amount > high) AS observed,
           observed = 0
    FROM cells LEFT JOIN limits USING (column_name) GROUP BY frame_name, column_name
    UNION ALL
    SELECT frame_name, 'net_identity', 'revenue_net',
           count(*) FILTER (round(abs(revenue_net - revenue_gross - option_net), 6) >= 0.005
                            OR (revenue_net IS NULL) <> (revenue_gross + option_net IS NULL)) AS observed,
           observed = 0
    FROM revenue_frames GROUP BY frame_name)
SELECT *, bool_and(passed) OVER (PARTITION BY frame_name) AS frame_passed
FROM checks WHERE frame_name <> 'baseline'
