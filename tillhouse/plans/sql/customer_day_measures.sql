-- uses: all_customer_measures, history_days
SELECT * FROM all_customer_measures
WHERE dt IN (SELECT day FROM history_days WHERE days_ago IN (0, 30))
