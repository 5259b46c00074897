WITH sized AS (
    SELECT * REPLACE (coalesce(order_qty, 0) AS order_qty) FROM drug_orders WHERE medicine_name IS NOT NULL
)
SELECT row_id, medicine_name, order_date, order_qty,
    avg(order_qty) OVER medicine + 2 * stddev_samp(order_qty) OVER medicine AS threshold
FROM sized
WINDOW medicine AS (PARTITION BY medicine_name)
QUALIFY order_qty > threshold
