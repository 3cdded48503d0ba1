SELECT *, if(row_count = 0, 'missing', 'thin') AS finding
FROM (SELECT day AS dt, count(dt) AS row_count,
             if(count(*) OVER week_before = 7, avg(count(dt)) OVER week_before, NULL) AS usual_rows
      FROM (SELECT unnest(generate_series(min(dt), max(dt), INTERVAL 1 DAY))::DATE AS day
            FROM order_history)
      LEFT JOIN order_history ON dt = day GROUP BY day
      WINDOW week_before AS (ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
WHERE row_count = 0 OR row_count < usual_rows / 4
