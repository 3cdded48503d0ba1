-- uses: daily_order_facts
SELECT ingest_dt, if(item_rows IS NULL, 'no_items', 'loaded') AS status,
       coalesce(item_rows, 0) AS item_rows, coalesce(option_rows, 0) AS option_rows,
       coalesce(fact_rows, 0) AS fact_rows, coalesce(dates, 0) AS dates_touched,
       coalesce(revenue, 0)::DOUBLE AS revenue_net
FROM (SELECT ingest_dt, count(*) AS item_rows FROM order_items GROUP BY ALL)
FULL JOIN (SELECT ingest_dt, count(*) AS option_rows FROM order_item_options GROUP BY ALL)
    USING (ingest_dt)
LEFT JOIN (SELECT ingest_dt, count(*) AS fact_rows, count(DISTINCT [dt]) AS dates,
                  sum(revenue_net::DECIMAL(24, 6)) AS revenue
           FROM daily_order_facts GROUP BY ALL) USING (ingest_dt)
