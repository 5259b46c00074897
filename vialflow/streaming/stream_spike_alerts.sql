WITH sized AS (
    SELECT * REPLACE (coalesce(order_qty, 0) AS order_qty) FROM drug_orders WHERE medicine_name IS NOT NULL
), thresholds AS (
    SELECT medicine_name, avg(order_qty) + 2 * stddev_samp(order_qty) AS threshold
    FROM sized
    GROUP BY ALL
    HAVING count(*) >= 12
)
SELECT DISTINCT update_id, row_id, medicine_name, coalesce(order_qty, 0) AS order_qty, threshold
FROM order_updates JOIN thresholds USING (medicine_name)
WHERE coalesce(order_qty, 0) > threshold
