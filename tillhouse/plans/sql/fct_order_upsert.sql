-- uses: fct_order_late_recompute, stored_orders
SELECT *, if(order_id IN (SELECT order_id FROM order_history), 'updated', 'inserted') AS merge_action
FROM fct_order_late_recompute WHERE order_id IS NOT NULL
UNION ALL BY NAME
SELECT *, 'kept' AS merge_action FROM stored_orders ANTI JOIN fct_order_late_recompute USING (order_id)
