WITH seasonal AS (
    SELECT e.*, base_qty - (base_qty % 10 + 10) % 10 AS rounded_qty, coalesce(f.factor, 1.0) AS factor,
        trunc(rounded_qty * coalesce(f.factor, 1.0))::BIGINT AS order_qty
    FROM order_entries e
    LEFT JOIN seasonal_factors f ON f.medicine_name = e.medicine_name AND f.month_no = month(e.order_date)
)
SELECT entry_id, medicine_name, distributor_loc, order_qty + counted_stock AS total_stock,
    CASE WHEN total_stock < 100000 THEN 'Understock' WHEN total_stock <= 300000 THEN 'Optimal'
        WHEN total_stock > 300000 THEN 'Overstock' END AS stock_status
FROM seasonal
WHERE stage = 'Dis'
