-- uses: exact_orders
WITH RECURSIVE cells AS (
    SELECT restaurant_id, month, count(*) AS orders
    FROM exact_orders WHERE restaurant_id IS NOT NULL AND month IS NOT NULL GROUP BY ALL),
sweeps AS (
    SELECT DISTINCT 0 AS sweep, month, 1::DOUBLE AS demand_index FROM cells
    UNION ALL
    SELECT sweep + 1, month, sum(orders) / sum(level) / avg(sum(orders) / sum(level)) OVER ()
    FROM (SELECT *, sum(orders) OVER own / sum(demand_index) OVER own AS level
          FROM cells JOIN sweeps USING (month) WHERE sweep < 20
          WINDOW own AS (PARTITION BY restaurant_id))
    GROUP BY sweep, month)
SELECT month, count(*) AS restaurants, sum(orders)::BIGINT AS orders, demand_index
FROM cells JOIN sweeps USING (month) WHERE sweep = 20 GROUP BY ALL
