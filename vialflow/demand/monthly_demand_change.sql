WITH monthly AS (
    SELECT medicine_name, date_trunc('month', order_date)::DATE AS month_start,
        sum(coalesce(order_qty, 0))::BIGINT AS total_qty, count(*) AS order_count
    FROM drug_orders
    WHERE medicine_name IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
)
SELECT medicine_name, month_start, total_qty,
    total_qty - lag(total_qty) OVER (PARTITION BY medicine_name ORDER BY month_start) AS spike_change
FROM monthly
