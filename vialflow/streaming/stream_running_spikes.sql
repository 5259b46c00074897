WITH sized AS (
    SELECT * REPLACE (coalesce(order_qty, 0) AS order_qty) FROM drug_orders WHERE medicine_name IS NOT NULL
)
SELECT row_id, medicine_name, order_qty, count(*) OVER earlier AS earlier_orders,
    avg(order_qty) OVER earlier + 2 * stddev_samp(order_qty) OVER earlier AS threshold
FROM sized
WINDOW earlier AS (
    PARTITION BY medicine_name ORDER BY received_at, row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY earlier_orders >= 12 AND order_qty > threshold
