WITH monthly AS (
    SELECT medicine_name, date_trunc('month', order_date)::DATE AS month_start,
        sum(coalesce(order_qty, 0))::BIGINT AS total_qty, count(*) AS order_count
    FROM drug_orders
    WHERE medicine_name IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
)
SELECT month_start,
    row_number() OVER (PARTITION BY month_start ORDER BY total_qty DESC, medicine_name)::INT AS demand_rank,
    medicine_name, total_qty,
    total_qty / nullif(sum(total_qty) OVER (PARTITION BY month_start), 0) AS demand_share
FROM monthly
QUALIFY demand_rank <= 10
