-- The order history with its month and exact amounts; `revenue` counts a missing amount as 0.
SELECT *, date_trunc('month', order_date)::DATE AS month,
       revenue_gross::DECIMAL(24, 6) AS gross, option_net::DECIMAL(24, 6) AS extras,
       revenue_net::DECIMAL(24, 6) AS net, coalesce(net, 0) AS revenue
FROM order_history
