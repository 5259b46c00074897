WITH inputs AS (
    SELECT row_id, coalesce(order_qty, 0) AS q, coalesce(days_in_stage, 0) AS d,
        coalesce(distributor_stock, 0) AS s, greatest(coalesce(sale_date - order_date, 0), 0) AS l,
        coalesce(sales_qty, 0) / (coalesce(distributor_stock, 0)::DOUBLE + 1e-9) AS r
    FROM drug_orders
    WHERE order_date IS NOT NULL AND expiry_date IS NOT NULL
)
SELECT row_id,
    coalesce((q - avg(q) OVER ()) / nullif(stddev_pop(q) OVER (), 0), 0) AS order_qty_z,
    coalesce((d - avg(d) OVER ()) / nullif(stddev_pop(d) OVER (), 0), 0) AS days_in_stage_z,
    coalesce((s - avg(s) OVER ()) / nullif(stddev_pop(s) OVER (), 0), 0) AS distributor_stock_z,
    coalesce((l - avg(l) OVER ()) / nullif(stddev_pop(l) OVER (), 0), 0) AS lead_time_z,
    coalesce((r - avg(r) OVER ()) / nullif(stddev_pop(r) OVER (), 0), 0) AS stock_turnover_rate_z
FROM inputs
