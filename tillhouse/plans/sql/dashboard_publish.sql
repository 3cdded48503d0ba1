-- uses: sales_trends_monthly, loyalty_impact, location_performance, discount_effectiveness
-- uses: recent_months, location_scorecard, customer_segmentation, churn_indicators
-- uses: location_retention, segmentation_chart_series, at_risk_worklist
SELECT object_name, row_count, revenue::DOUBLE AS revenue_net FROM (
    SELECT 'sales_trends_monthly', count(*), sum(revenue_net::DECIMAL(24, 6))
              FROM sales_trends_monthly
    UNION ALL SELECT 'loyalty_impact', count(*), sum(revenue_net::DECIMAL(24, 6))
              FROM loyalty_impact
    UNION ALL SELECT 'location_performance', count(*), sum(revenue_net::DECIMAL(24, 6))
              FROM location_performance
    UNION ALL SELECT 'discount_effectiveness', count(*), sum(revenue_net::DECIMAL(24, 6))
              FROM discount_effectiveness
    UNION ALL SELECT 'recent_months', count(*), sum(revenue_net::DECIMAL(24, 6))
              FROM recent_months
    UNION ALL SELECT 'location_scorecard', count(*), sum(revenue_net::DECIMAL(24, 6))
              FROM location_scorecard
    UNION ALL SELECT 'customer_segmentation', count(*), NULL FROM customer_segmentation
    UNION ALL SELECT 'churn_indicators', count(*), NULL FROM churn_indicators
    UNION ALL SELECT 'location_retention', count(*), NULL FROM location_retention
    UNION ALL SELECT 'segmentation_chart_series', count(*), NULL FROM segmentation_chart_series
    UNION ALL SELECT 'at_risk_worklist', count(*), NULL FROM at_risk_worklist
) AS panels(object_name, row_count, revenue)
