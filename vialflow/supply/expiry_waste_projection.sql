WITH RECURSIVE sales AS (
    SELECT medicine_name, sum(sales_qty) AS yearly
    FROM drug_orders
    WHERE stage = 'Ret' AND year(sale_date) = 2024
    GROUP BY ALL
), batches AS (
    SELECT medicine_name, expiry_date, sum(distributor_stock) AS stock,
        greatest(coalesce(yearly, 0), 0) * (expiry_date - DATE '2024-12-31') // 366 AS sellable,
        row_number() OVER (PARTITION BY medicine_name ORDER BY expiry_date) AS turn
    FROM drug_orders LEFT JOIN sales USING (medicine_name)
    WHERE medicine_name IS NOT NULL AND stage = 'Dis' AND distributor_stock > 0
        AND expiry_date > DATE '2024-12-31'
    GROUP BY medicine_name, expiry_date, yearly
), served AS (
    SELECT *, least(stock, sellable) AS sold, 0::HUGEINT AS sold_before FROM batches WHERE turn = 1
    UNION ALL
    SELECT b.*, least(b.stock, b.sellable - s.sold_before - s.sold), s.sold_before + s.sold
    FROM served s JOIN batches b ON b.medicine_name = s.medicine_name AND b.turn = s.turn + 1
)
SELECT medicine_name, expiry_date, stock::BIGINT AS batch_stock, sold::BIGINT AS projected_sold,
    (stock - sold)::BIGINT AS projected_waste
FROM served
