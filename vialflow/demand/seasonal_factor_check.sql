WITH orders AS (
    SELECT medicine_name, month(order_date) AS month_no, coalesce(order_qty, 0) AS qty
    FROM drug_orders
    WHERE order_date IS NOT NULL
), unlisted AS (
    SELECT medicine_name, avg(qty) AS base_avg_qty
    FROM orders ANTI JOIN seasonal_factors USING (medicine_name, month_no)
    GROUP BY ALL
), listed AS (
    SELECT f.medicine_name, f.month_no, factor AS listed_factor, count(qty) AS order_count,
        avg(qty) AS avg_qty
    FROM seasonal_factors f LEFT JOIN orders USING (medicine_name, month_no)
    GROUP BY ALL
)
SELECT listed.*, base_avg_qty, avg_qty / nullif(base_avg_qty, 0) AS observed_factor
FROM listed LEFT JOIN unlisted USING (medicine_name)
