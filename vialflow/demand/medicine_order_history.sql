SELECT row_id, order_date, coalesce(order_qty, 0) AS order_qty
FROM drug_orders
WHERE medicine_name = 'Velquorin 500'
