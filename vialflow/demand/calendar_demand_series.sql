WITH monthly AS (
    SELECT medicine_name, date_trunc('month', order_date)::DATE AS month_start,
        sum(coalesce(order_qty, 0))::BIGINT AS total_qty, count(*) AS order_count
    FROM drug_orders
    WHERE medicine_name IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
), spans AS (
    SELECT medicine_name, min(month_start) AS first_month,
        date_diff('month', min(month_start), max(month_start)) + 1 AS n
    FROM monthly
    GROUP BY medicine_name
), calendar AS (
    SELECT medicine_name, n, t, (first_month + to_months(t::INT))::DATE AS month_start
    FROM (SELECT *, unnest(range(n)) AS t FROM spans WHERE n >= 1)
), series AS (
    SELECT calendar.*, coalesce(total_qty, 0) AS y, coalesce(order_count, 0) AS order_count
    FROM calendar LEFT JOIN monthly USING (medicine_name, month_start)
)
SELECT medicine_name, month_start, y AS total_qty, order_count,
    y - lag(y) OVER months AS month_change, y - lag(y, 12) OVER months AS year_change
FROM series
WINDOW months AS (PARTITION BY medicine_name ORDER BY t)
