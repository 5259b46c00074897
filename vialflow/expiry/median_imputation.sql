WITH inputs AS (
    SELECT row_id, order_qty, days_in_stage, distributor_stock, sale_date - order_date AS time_since_sale,
        sales_qty / if(order_qty = 0, 1, order_qty) AS turnover_ratio
    FROM drug_orders
)
SELECT row_id,
    coalesce(order_qty, median(order_qty) OVER ()) AS order_qty,
    coalesce(days_in_stage, median(days_in_stage) OVER ()) AS days_in_stage,
    coalesce(distributor_stock, median(distributor_stock) OVER ()) AS distributor_stock,
    coalesce(time_since_sale, median(time_since_sale) OVER ()) AS time_since_sale,
    coalesce(turnover_ratio, median(turnover_ratio) OVER ()) AS turnover_ratio,
    (5 - list_count([order_qty, days_in_stage, distributor_stock, time_since_sale, turnover_ratio]))::INT
        AS missing_inputs
FROM inputs
