WITH monthly AS (
    SELECT medicine_name, date_trunc('month', order_date)::DATE AS month_start,
        sum(coalesce(order_qty, 0))::BIGINT AS total_qty, count(*) AS order_count
    FROM drug_orders
    WHERE medicine_name IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
), totals AS (
    SELECT medicine_name, sum(coalesce(order_qty, 0))::BIGINT AS total_qty
    FROM drug_orders
    WHERE medicine_name IS NOT NULL
    GROUP BY ALL
), months AS (
    SELECT medicine_name, count(*) AS active_months, avg(total_qty) AS avg_monthly_qty,
        max(total_qty) AS peak_monthly_qty,
        first(month_start ORDER BY total_qty DESC, month_start) AS peak_month
    FROM monthly
    GROUP BY ALL
), cards AS (
    SELECT medicine_name,
        unnest(['total_quantity_ordered', 'average_monthly_demand', 'peak_monthly_demand']) AS metric,
        unnest(['Total Quantity Ordered', 'Average Monthly Demand', 'Peak Monthly Demand']) AS metric_label,
        unnest([total_qty, round_even(avg_monthly_qty, 0)::BIGINT, peak_monthly_qty]) AS amount,
        unnest([NULL, NULL, strftime(peak_month, '%Y-%m')]) AS month_text
    FROM totals LEFT JOIN months USING (medicine_name)
)
SELECT medicine_name, metric, metric_label, format('{:,}', amount) AS value_text, month_text FROM cards
