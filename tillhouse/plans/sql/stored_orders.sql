-- The order history with its times as plain UTC timestamps.
SELECT * REPLACE (make_timestamp(epoch_us(order_ts)) AS order_ts) FROM order_history
