-- uses: all_customer_days, history_days
SELECT * FROM all_customer_days WHERE dt IN (SELECT day FROM history_days WHERE days_ago <= 7)
