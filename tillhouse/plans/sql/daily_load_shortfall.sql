-- uses: daily_order_facts, fct_order_late_recompute
WITH replaced AS (
    SELECT * FROM daily_order_facts QUALIFY ingest_dt = max(ingest_dt) OVER (PARTITION BY dt)),
actual AS (
    SELECT [order_id, restaurant_id, customer_id, is_loyalty_member::VARCHAR] AS fact, order_date,
           revenue_net::DECIMAL(24, 6) AS net
    FROM replaced),
expected AS (
    SELECT [order_id, restaurant_id, customer_id, is_loyalty_member::VARCHAR] AS fact, order_date,
           revenue_net::DECIMAL(24, 6) AS net
    FROM fct_order_late_recompute)
SELECT coalesce(a.order_date, e.order_date) AS order_date,
       count(a.fact) FILTER (e.fact IS NOT NULL AND a.net IS NOT DISTINCT FROM e.net) AS matching_orders,
       count(*) FILTER (a.fact IS NULL) AS missing_orders,
       count(*) FILTER (e.fact IS NULL) AS surplus_orders,
       count(a.fact) FILTER (e.fact IS NOT NULL AND a.net IS DISTINCT FROM e.net) AS changed_orders,
       coalesce(sum(a.net), 0)::DOUBLE AS actual_revenue,
       coalesce(sum(e.net), 0)::DOUBLE AS expected_revenue
FROM actual a FULL JOIN expected e
  ON a.fact IS NOT DISTINCT FROM e.fact AND a.order_date IS NOT DISTINCT FROM e.order_date
GROUP BY 1
HAVING matching_orders < count(*)
