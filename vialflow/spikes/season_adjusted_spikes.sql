WITH sized AS (
    SELECT * REPLACE (coalesce(order_qty, 0) AS order_qty) FROM drug_orders WHERE medicine_name IS NOT NULL
), adjusted AS (
    SELECT row_id, o.medicine_name, order_qty, order_qty / coalesce(factor, 1) AS adjusted_qty
    FROM sized o
    LEFT JOIN seasonal_factors f ON f.medicine_name = o.medicine_name AND month_no = month(order_date)
), judged AS (
    SELECT *,
        order_qty > avg(order_qty) OVER own + 2 * stddev_samp(order_qty) OVER own AS is_raw,
        adjusted_qty > avg(adjusted_qty) OVER own + 2 * stddev_samp(adjusted_qty) OVER own
            AND adjusted_qty > min(adjusted_qty) OVER own AS is_adjusted
    FROM adjusted
    WINDOW own AS (PARTITION BY medicine_name)
)
SELECT row_id, medicine_name, order_qty, adjusted_qty,
    CASE WHEN NOT is_adjusted THEN 'seasonal' WHEN NOT is_raw THEN 'hidden' ELSE 'unexplained' END AS verdict
FROM judged
WHERE is_raw OR is_adjusted
