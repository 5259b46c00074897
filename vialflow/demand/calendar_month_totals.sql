WITH calendar AS (
    SELECT last_day(unnest(
        generate_series(date_trunc('month', min(order_date)), max(order_date), INTERVAL 1 MONTH)
    )) AS month_end
    FROM drug_orders
)
SELECT month_end, count(row_id) AS order_count, coalesce(sum(order_qty), 0)::BIGINT AS total_qty,
    coalesce(sum(distributor_stock), 0)::BIGINT AS total_stock,
    coalesce(sum(sales_qty), 0)::BIGINT AS total_sales
FROM calendar LEFT JOIN drug_orders ON last_day(order_date) = month_end
GROUP BY ALL
