WITH monthly AS (
    SELECT medicine_name, date_trunc('month', order_date)::DATE AS month_start,
        sum(coalesce(order_qty, 0))::BIGINT AS total_qty, count(*) AS order_count
    FROM drug_orders
    WHERE medicine_name IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
), spans AS (
    SELECT medicine_name, min(month_start) AS first_month,
        date_diff('month', min(month_start), DATE '2024-06-01') + 1 AS n
    FROM monthly
    GROUP BY medicine_name
), calendar AS (
    SELECT medicine_name, n, t, (first_month + to_months(t::INT))::DATE AS month_start
    FROM (SELECT *, unnest(range(n)) AS t FROM spans WHERE n >= 24)
), series AS (
    SELECT calendar.*, coalesce(total_qty, 0) AS y, coalesce(order_count, 0) AS order_count
    FROM calendar LEFT JOIN monthly USING (medicine_name, month_start)
), lines AS (
    SELECT medicine_name, count(*) AS n, min(month_start) AS first_month,
        regr_intercept(y, t) AS a, regr_slope(y, t) AS b
    FROM series
    GROUP BY ALL
), effects AS (
    SELECT medicine_name, t % 12 AS phase, avg(y - a - b * t) AS effect
    FROM series JOIN lines USING (medicine_name)
    GROUP BY ALL
), estimates AS (
    SELECT m.medicine_name, n, t, (first_month + to_months(t::INT))::DATE AS month_start,
        a + b * t + effect AS estimate
    FROM (SELECT *, unnest(range(n + 6)) AS t FROM lines) m
    JOIN effects e ON e.medicine_name = m.medicine_name AND phase = t % 12
)
SELECT medicine_name, month_start, coalesce(total_qty, 0) AS actual_qty, estimate AS forecast_qty
FROM estimates LEFT JOIN monthly USING (medicine_name, month_start)
WHERE t >= n
