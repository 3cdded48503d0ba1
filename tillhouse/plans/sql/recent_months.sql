-- uses: sales_trends_monthly
SELECT * FROM (SELECT * FROM sales_trends_monthly ORDER BY month DESC NULLS FIRST LIMIT 24)
ORDER BY month NULLS LAST
