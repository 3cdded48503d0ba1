-- uses: typed_options
WITH keyed AS (
    SELECT order_id, lineitem_id, min(nullif(lower(trim(item_category, ' ')), '')) AS category,
           count(*) OVER (PARTITION BY category) AS category_lines
    FROM order_items WHERE order_id IS NOT NULL AND lineitem_id IS NOT NULL
    GROUP BY order_id, lineitem_id)
SELECT category, nullif(lower(trim(option_group_name, ' ')), '') AS option_group_name,
       nullif(lower(trim(option_name, ' ')), '') AS option_name,
       count(DISTINCT (order_id, lineitem_id)) AS lines_with_option,
       max(category_lines) AS category_lines,
       count(DISTINCT (order_id, lineitem_id)) / max(category_lines) AS attach_rate,
       coalesce(sum(amount), 0)::DOUBLE AS option_net
FROM keyed JOIN typed_options USING (order_id, lineitem_id) GROUP BY ALL
