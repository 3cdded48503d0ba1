-- uses: churn_severities
SELECT * EXCLUDE (at_risk), count(*) OVER () AS at_risk_total
FROM churn_severities WHERE at_risk
ORDER BY days_since_last_order DESC, customer_id LIMIT 200
