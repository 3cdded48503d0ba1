-- uses: typed_lines
SELECT restaurant_id,
       (row_number() OVER (PARTITION BY restaurant_id ORDER BY round(sum(amount), 2) DESC, item))::INTEGER
           AS item_rank,
       item, sum(item_quantity)::BIGINT AS units, round(sum(amount), 2)::DOUBLE AS revenue_gross
FROM typed_lines WHERE item IS NOT NULL AND restaurant_id IS NOT NULL AND amount IS NOT NULL
GROUP BY restaurant_id, item QUALIFY item_rank <= 10
