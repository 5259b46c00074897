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
    FROM (SELECT *, unnest(range(n)) AS t FROM spans WHERE n >= 36)
), series AS (
    SELECT calendar.*, coalesce(total_qty, 0) AS y, coalesce(order_count, 0) AS order_count
    FROM calendar LEFT JOIN monthly USING (medicine_name, month_start)
), fitted AS (
    SELECT * FROM series WHERE t < n - 12
), lines AS (
    SELECT medicine_name, count(*) AS n, min(month_start) AS first_month,
        regr_intercept(y, t) AS a, regr_slope(y, t) AS b
    FROM fitted
    GROUP BY ALL
), effects AS (
    SELECT medicine_name, t % 12 AS phase, avg(y - a - b * t) AS effect
    FROM fitted JOIN lines USING (medicine_name)
    GROUP BY ALL
), estimates AS (
    SELECT m.medicine_name, n, t, (first_month + to_months(t::INT))::DATE AS month_start,
        a + b * t + effect AS estimate
    FROM (SELECT *, unnest(range(n + 12)) AS t FROM lines) m
    JOIN effects e ON e.medicine_name = m.medicine_name AND phase = t % 12
), starts AS (
    SELECT medicine_name, count(*) AS n, max(month_start) AS last_month,
        avg(y) FILTER (t < 12) AS l, (avg(y) FILTER (t BETWEEN 12 AND 23) - avg(y) FILTER (t < 12)) / 12 AS b,
        list(y ORDER BY month(month_start)) FILTER (t < 12) AS first_year
    FROM fitted
    GROUP BY ALL
), states AS (
    SELECT medicine_name, n, last_month, 0 AS t, l, b, list_transform(first_year, lambda y: y - l) AS s
    FROM starts
    UNION ALL
    SELECT medicine_name, n, last_month, t + 1, l + b + 0.3 * e, b + 0.03 * e,
        list_transform(s, lambda v, i: v + if(i = month_no, 0.2 * e, 0))
    FROM (
        SELECT states.*, month(month_start) AS month_no, y - l - b - s[month(month_start)] AS e
        FROM states JOIN fitted USING (medicine_name, t)
    )
), forecasts AS (
    SELECT medicine_name, 'seasonal_naive' AS model, t + 12 AS t, y::DOUBLE AS estimate FROM fitted
    UNION ALL
    SELECT medicine_name, 'trend_season', t, estimate FROM estimates
    UNION ALL
    SELECT medicine_name, 'holt_winters', n - 1 + h, l + h * b + s[month(last_month + to_months(h))]
    FROM (SELECT *, unnest(range(1, 13))::INT AS h FROM states WHERE t = n)
)
SELECT medicine_name, model, avg(abs(y - estimate)) AS mae, sqrt(avg((y - estimate) ** 2)) AS rmse,
    avg(y - estimate) AS bias
FROM series JOIN forecasts USING (medicine_name, t)
WHERE t >= n - 12
GROUP BY ALL
