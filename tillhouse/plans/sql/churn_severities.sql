-- The churn indicators with their warning levels.
-- uses: churn_indicators
SELECT *,
       CASE WHEN avg_days_between_orders > 30 THEN 'red' WHEN avg_days_between_orders > 15 THEN 'amber'
            ELSE 'none' END AS gap_severity,
       CASE WHEN spend_change_pct < -0.5 THEN 'red' WHEN spend_change_pct < -0.2 THEN 'amber'
            ELSE 'none' END AS spend_severity
FROM churn_indicators
