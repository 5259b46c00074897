WITH winners AS (
    SELECT * FROM order_updates
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY changed_at DESC, update_id DESC) = 1
), merged AS (
    SELECT * FROM winners
    UNION ALL BY NAME
    SELECT * FROM drug_orders ANTI JOIN winners USING (row_id)
), earlier AS (
    SELECT medicine_name, date_trunc('month', order_date)::DATE AS month_start,
        sum(coalesce(order_qty, 0))::BIGINT AS total_qty, count(*) AS order_count
    FROM drug_orders
    WHERE medicine_name IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
), later AS (
    SELECT medicine_name, date_trunc('month', order_date)::DATE AS month_start,
        sum(coalesce(order_qty, 0))::BIGINT AS total_qty, count(*) AS order_count
    FROM merged
    WHERE medicine_name IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
)
SELECT medicine_name, month_start,
    coalesce(earlier.total_qty, 0) AS qty_before, coalesce(later.total_qty, 0) AS qty_after,
    coalesce(earlier.order_count, 0) AS orders_before, coalesce(later.order_count, 0) AS orders_after
FROM earlier FULL JOIN later USING (medicine_name, month_start)
