WITH monthly AS (
    SELECT medicine_name, date_trunc('month', expiry_date)::DATE AS month_start,
        sum(coalesce(order_qty, 0))::BIGINT AS total_qty, count(*) AS order_count
    FROM drug_orders
    WHERE medicine_name IS NOT NULL AND expiry_date IS NOT NULL
    GROUP BY ALL
), cells AS (
    SELECT medicine_name, unnest((SELECT list(DISTINCT month_start) FROM monthly)) AS month_start
    FROM (SELECT DISTINCT medicine_name FROM monthly)
)
SELECT medicine_name, month_start, coalesce(total_qty, 0) AS total_qty
FROM cells LEFT JOIN monthly USING (medicine_name, month_start)
