"""Dashboard view definitions as SQL strings, since a catalog can only store views as SQL.

Each view queries a database's two gold tables and returns the same rows as the report function of
the same name.
"""

from __future__ import annotations

from tillhouse.functions.columns import quote_identifier
from tillhouse.functions.money import grand_total_sql, subtotals_sql, total_sql
from tillhouse.marts.measures import RISK_DAYS
from tillhouse.operators.snapshots import LOOKBACK_DAYS


def shared_total_subqueries(database: str) -> tuple[str, str]:
    """Return the monthly and per-customer aggregate subqueries shared by several views."""
    fact_table = quote_identifier(database, "fct_order")
    per_month = f"""
        SELECT trunc(order_date, 'month') AS month, restaurant_id, has_discount, count(*) AS visits,
               {subtotals_sql("revenue_net")}, {subtotals_sql("revenue_gross")}
        FROM {fact_table} GROUP BY ALL"""
    per_customer = f"""
        SELECT is_loyalty_member, customer_id, count(*) AS visits,
               {total_sql("revenue_net")} AS revenue_net, count(order_date) AS dated_visits,
               min(order_date) AS first_date, max(order_date) AS last_date
        FROM {fact_table} GROUP BY ALL"""
    return per_month, per_customer


def view_definitions(database: str) -> dict[str, str]:
    """Return a mapping of view name to SQL query."""
    fact_table = quote_identifier(database, "fct_order")
    snapshot_table = quote_identifier(database, "fct_customer_day")
    latest_dt = f"(SELECT max(dt) FROM {snapshot_table})"
    per_month, per_customer = shared_total_subqueries(database)
    net = grand_total_sql("revenue_net")
    gross = grand_total_sql("revenue_gross")
    total_spend = total_sql("revenue_net")
    sales_metrics = (
        f"{net} AS revenue_net, sum(visits) AS orders, {net} / sum(visits) AS aov"
    )
    return {
        "customer_segmentation": f"""
            SELECT clv_band, rfm_segment, member IS NOT NULL AS is_loyalty_member,
                   count(*) AS customer_count
            FROM {snapshot_table}
            LEFT JOIN (SELECT DISTINCT customer_id AS member FROM ({per_customer})
                       WHERE is_loyalty_member)
                ON member = customer_id
            WHERE dt = {latest_dt}
            GROUP BY ALL""",
        "churn_indicators": f"""
            WITH two_days AS (
                SELECT *, lag(rint(100 * revenue_30d)) OVER (PARTITION BY customer_id ORDER BY dt)
                          AS earlier_cents
                FROM {snapshot_table}
                WHERE dt = {latest_dt} OR dt = date_sub({latest_dt}, {LOOKBACK_DAYS})),
            rhythms AS (
                SELECT customer_id,
                       try_divide(datediff(max(last_date), min(first_date)), sum(dated_visits) - 1)
                           AS gap
                FROM ({per_customer}) GROUP BY customer_id)
            SELECT customer_id, dt, days_since_last_order, orders_30d, revenue_30d, orders_90d,
                   revenue_90d, days_since_last_order >= {RISK_DAYS} AS at_risk,
                   gap AS avg_days_between_orders,
                   try_divide(rint(100 * revenue_30d) - earlier_cents, earlier_cents) + 0D
                       AS spend_change_pct
            FROM two_days LEFT JOIN rhythms USING (customer_id)
            WHERE dt = {latest_dt}""",
        "sales_trends_monthly": f"""
            SELECT month, {sales_metrics} FROM ({per_month}) GROUP BY ALL ORDER BY month NULLS LAST""",
        "loyalty_impact": f"""
            SELECT is_loyalty_member, {total_spend} AS revenue_net, sum(visits) AS orders,
                   {total_spend} / sum(visits) AS aov, count_if(visits >= 2) / count(*) AS repeat_rate
            FROM ({per_customer}) GROUP BY ALL""",
        "location_performance": f"""
            SELECT restaurant_id, {sales_metrics} FROM ({per_month})
            GROUP BY ALL ORDER BY revenue_net DESC NULLS LAST, restaurant_id NULLS LAST""",
        "discount_effectiveness": f"""
            SELECT has_discount, {gross} AS revenue_gross, {net} AS revenue_net,
                   sum(visits) AS orders, try_divide({net}, {gross}) + 0D AS net_to_gross_ratio
            FROM ({per_month}) GROUP BY ALL""",
        "location_retention": f"""
            SELECT restaurant_id, count_if(visits >= 2) / count(*) AS repeat_customer_rate,
                   sum(visits) / (datediff(max(last_date), min(first_date)) div 7 + 1)
                       AS orders_per_week
            FROM (SELECT restaurant_id, count(*) AS visits,
                         min(order_date) AS first_date, max(order_date) AS last_date
                  FROM {fact_table} WHERE restaurant_id IS NOT NULL GROUP BY restaurant_id, customer_id)
            GROUP BY ALL""",
    }
