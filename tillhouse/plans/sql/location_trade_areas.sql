-- uses: location_switching, exact_orders
WITH RECURSIVE links AS (
    SELECT unnest([restaurant_a, restaurant_b]) AS origin, unnest([restaurant_b, restaurant_a]) AS target
    FROM location_switching
    WHERE switchers >= 5 AND 25 * switchers >= customers_a AND 25 * switchers >= customers_b),
restaurants AS (
    SELECT restaurant_id, round(sum(revenue), 2) AS revenue
    FROM exact_orders WHERE restaurant_id IS NOT NULL GROUP BY ALL),
reach AS (
    SELECT restaurant_id, restaurant_id AS reached FROM restaurants
    UNION
    SELECT restaurant_id, target FROM reach JOIN links ON origin = reached)
SELECT restaurant_id, area_id, area_size, revenue::DOUBLE AS revenue_net,
       (rank() OVER (PARTITION BY area_id ORDER BY revenue DESC))::INTEGER AS area_rank
FROM (SELECT restaurant_id, min(reached) AS area_id, count(*) AS area_size FROM reach GROUP BY ALL)
JOIN restaurants USING (restaurant_id)
