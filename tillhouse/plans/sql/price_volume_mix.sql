-- uses: typed_lines
WITH sold AS (
    SELECT item, date_trunc('month', order_date)::DATE AS month,
           sum(item_quantity) AS units, sum(amount) AS revenue
    FROM typed_lines
    WHERE item IS NOT NULL AND order_date IS NOT NULL AND item_price > 0 AND item_quantity > 0
    GROUP BY ALL),
months AS (
    SELECT date_trunc('month', order_date)::DATE AS month, round(coalesce(sum(amount), 0), 2) AS revenue,
           round(sum(if(item IS NOT NULL AND item_price > 0 AND item_quantity > 0, 0, coalesce(amount, 0))), 2)
               AS other
    FROM typed_lines WHERE order_date IS NOT NULL GROUP BY ALL),
staying AS (
    SELECT a.month, round(sum(b.revenue), 2) AS old,
           round((sum(b.revenue) * sum(a.units) / sum(b.units))::DECIMAL(24, 6), 2) AS new_units,
           round(sum((a.units * b.revenue / b.units)::DECIMAL(24, 6)), 2) AS new_mix,
           round(sum(a.revenue), 2) AS new_prices
    FROM sold a JOIN sold b ON a.item = b.item AND a.month = b.month + INTERVAL 1 MONTH
    GROUP BY ALL)
SELECT a.month, b.revenue::DOUBLE AS revenue_before,
       coalesce(new_units - old, 0)::DOUBLE AS volume_effect,
       coalesce(new_mix - new_units, 0)::DOUBLE AS mix_effect,
       coalesce(new_prices - new_mix, 0)::DOUBLE AS price_effect,
       (a.revenue - b.revenue - coalesce(new_prices - old, 0) - a.other + b.other)::DOUBLE AS menu_effect,
       (a.other - b.other)::DOUBLE AS other_effect,
       a.revenue::DOUBLE AS revenue_gross
FROM months a JOIN months b ON a.month = b.month + INTERVAL 1 MONTH
LEFT JOIN staying ON staying.month = a.month
