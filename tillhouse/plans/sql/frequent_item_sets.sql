-- uses: basket_items
WITH RECURSIVE held AS (
    SELECT order_id, [item] AS items, all_baskets FROM basket_items
    QUALIFY count(*) OVER (PARTITION BY item) >= greatest(5, all_baskets / 2000)
    UNION ALL
    SELECT order_id, list_append(items, item), held.all_baskets
    FROM held JOIN basket_items USING (order_id) WHERE item > items[-1]
    QUALIFY count(*) OVER (PARTITION BY items, item) >= greatest(5, held.all_baskets / 2000))
SELECT array_to_string(items, ' + ') AS item_set, len(items)::INTEGER AS set_size,
       count(*) AS baskets, count(*) / max(all_baskets) AS support
FROM held GROUP BY items
