SELECT medicine_name, distributor_loc, count(*) AS order_count,
    count(*) FILTER (stock_status = 'Understock') AS understock_orders,
    count(*) FILTER (stock_status = 'Optimal') AS optimal_orders,
    count(*) FILTER (stock_status = 'Overstock') AS overstock_orders,
    count(*) FILTER (distributor_stock <= 10000) AS critical_orders,
    sum(coalesce(distributor_stock, 0))::BIGINT AS total_stock,
    sum(coalesce(order_qty, 0))::BIGINT AS total_qty
FROM drug_orders
WHERE stage = 'Dis' AND medicine_name IS NOT NULL AND distributor_loc IS NOT NULL
GROUP BY ALL
