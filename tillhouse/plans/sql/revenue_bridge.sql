-- uses: fct_order_build
WITH facts AS (
    SELECT revenue_net::DECIMAL(24, 6) AS net, option_net::DECIMAL(24, 6) AS extras,
           row_number() OVER (PARTITION BY order_id) AS row_no
    FROM fct_order_build)
SELECT step_no, step, coalesce(amount, 0)::DOUBLE AS amount
FROM (VALUES
    (1, 'line_revenue', (SELECT sum(amount) FROM typed_lines)),
    (2, 'options_delivered', (SELECT sum(amount) FROM typed_options)),
    (3, 'options_without_order',
        (SELECT -sum(amount) FROM typed_options ANTI JOIN order_items USING (order_id))),
    (4, 'options_repeated_on_split_orders', (SELECT sum(extras) FROM facts WHERE row_no > 1)),
    (5, 'options_on_unpriced_rows', (SELECT -sum(extras) FROM facts WHERE net IS NULL)),
    (6, 'fact_revenue', (SELECT sum(net) FROM facts))) AS steps(step_no, step, amount)
