WITH sums AS (
    SELECT medicine_name, retailer_loc, date_trunc('month', order_date)::DATE AS month_start,
        sum(coalesce(order_qty, 0))::BIGINT AS total_qty
    FROM drug_orders
    WHERE medicine_name IS NOT NULL AND retailer_loc IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
)
SELECT sums.*, avg(total_qty) OVER pair + 2 * stddev_samp(total_qty) OVER pair AS threshold,
    latitude, longitude
FROM sums LEFT JOIN cities ON city = retailer_loc
WINDOW pair AS (PARTITION BY medicine_name, retailer_loc)
QUALIFY total_qty > threshold AND count(*) OVER pair >= 12
