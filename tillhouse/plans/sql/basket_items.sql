-- Which items each order holds, with the number of all baskets.
-- uses: typed_lines
SELECT *, count(DISTINCT order_id) OVER () AS all_baskets
FROM (SELECT DISTINCT order_id, item FROM typed_lines WHERE order_id IS NOT NULL AND item IS NOT NULL)
