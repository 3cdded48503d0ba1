-- uses: churn_severities
SELECT at_risk, gap_severity, spend_severity, count(*) AS customers,
       sum(revenue_90d::DECIMAL(18, 2))::DOUBLE AS revenue_90d
FROM churn_severities GROUP BY ALL
