-- uses: typed_lines
SELECT item, count(*) AS weeks,
       if(max(price) - min(price) > 0.0049999999, regr_slope(ln(share), ln(price)), NULL) AS elasticity,
       if(max(price) - min(price) > 0.0049999999, regr_intercept(ln(share), ln(price)), NULL)
           AS intercept
FROM (SELECT item, date_trunc('week', order_date) AS week,
             sum(amount)::DOUBLE / sum(item_quantity) AS price,
             sum(item_quantity) / sum(sum(item_quantity)) OVER (PARTITION BY week) AS share
      FROM typed_lines
      WHERE item IS NOT NULL AND order_date IS NOT NULL AND item_price > 0 AND item_quantity > 0
      GROUP BY item, week)
GROUP BY item HAVING count(*) >= 8
