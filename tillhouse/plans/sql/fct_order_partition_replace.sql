-- uses: daily_order_facts, stored_orders
SELECT * EXCLUDE (ingest_dt), ingest_dt AS loaded_from
FROM daily_order_facts QUALIFY ingest_dt = max(ingest_dt) OVER (PARTITION BY dt)
UNION ALL BY NAME
SELECT * FROM stored_orders AS h
WHERE NOT EXISTS (FROM daily_order_facts AS d WHERE d.dt IS NOT DISTINCT FROM h.dt)
