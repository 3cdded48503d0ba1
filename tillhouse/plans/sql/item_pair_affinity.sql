-- uses: basket_items
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY item) AS holders FROM basket_items)
SELECT a.item AS item_a, b.item AS item_b, count(*) AS baskets,
       count(*) / max(a.holders) AS confidence_a_to_b, count(*) / max(b.holders) AS confidence_b_to_a,
       count(*) * max(a.all_baskets) / (max(a.holders) * max(b.holders)) AS lift
FROM counted AS a JOIN counted AS b ON a.order_id = b.order_id AND a.item < b.item
GROUP BY ALL HAVING count(*) >= 5
