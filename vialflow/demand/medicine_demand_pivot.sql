WITH monthly AS (
    SELECT medicine_name, date_trunc('month', order_date)::DATE AS month_start,
        sum(coalesce(order_qty, 0))::BIGINT AS total_qty, count(*) AS order_count
    FROM drug_orders
    WHERE medicine_name IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
)
SELECT month_start,
    sum(if(medicine_name = 'Velquorin 500', total_qty, 0))::BIGINT AS velquorin_500,
    sum(if(medicine_name = 'Ombrathex', total_qty, 0))::BIGINT AS ombrathex,
    sum(if(medicine_name = 'Tazrivane Forte', total_qty, 0))::BIGINT AS tazrivane_forte,
    (sum(total_qty) - velquorin_500 - ombrathex - tazrivane_forte)::BIGINT AS other_medicines
FROM monthly
GROUP BY month_start
