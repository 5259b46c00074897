WITH RECURSIVE monthly AS (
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
    FROM (SELECT *, unnest(range(n)) AS t FROM spans WHERE n >= 24)
), series AS (
    SELECT calendar.*, coalesce(total_qty, 0) AS y, coalesce(order_count, 0) AS order_count
    FROM calendar LEFT JOIN monthly USING (medicine_name, month_start)
), starts AS (
    SELECT medicine_name, count(*) AS n, max(month_start) AS last_month,
        avg(y) FILTER (t < 12) AS l, (avg(y) FILTER (t BETWEEN 12 AND 23) - avg(y) FILTER (t < 12)) / 12 AS b,
        list(y ORDER BY month(month_start)) FILTER (t < 12) AS first_year
    FROM series
    GROUP BY ALL
), states AS (
    SELECT medicine_name, n, last_month, 0 AS t, l, b, list_transform(first_year, lambda y: y - l) AS s
    FROM starts
    UNION ALL
    SELECT medicine_name, n, last_month, t + 1, l + b + 0.3 * e, b + 0.03 * e,
        list_transform(s, lambda v, i: v + if(i = month_no, 0.2 * e, 0))
    FROM (
        SELECT states.*, month(month_start) AS month_no, y - l - b - s[month(month_start)] AS e
        FROM states JOIN series USING (medicine_name, t)
    )
)
SELECT medicine_name, horizon, (last_month + to_months(horizon))::DATE AS month_start,
    l + horizon * b + s[month(month_start)] AS forecast_qty
FROM (SELECT *, unnest(range(1, 13))::INT AS horizon FROM states WHERE t = n)
