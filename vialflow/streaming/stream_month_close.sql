WITH judged AS (
    SELECT medicine_name, date_trunc('month', order_date)::DATE AS month_start, coalesce(order_qty, 0) AS qty,
        received_at >= month_start + INTERVAL 1 MONTH + INTERVAL 7 DAY AS late
    FROM drug_orders
    WHERE medicine_name IS NOT NULL AND order_date IS NOT NULL
)
SELECT medicine_name, month_start,
    count(*) FILTER (NOT late) AS closed_orders, sum(if(late, 0, qty))::BIGINT AS closed_qty,
    count(*) FILTER (late) AS late_orders, sum(if(late, qty, 0))::BIGINT AS late_qty
FROM judged
GROUP BY ALL
