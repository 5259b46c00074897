WITH typed AS (
    SELECT medicine_name,
        CASE WHEN regexp_full_match(trim(order_qty, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(TRY_CAST(order_qty AS DOUBLE)) THEN TRY_CAST(order_qty AS DOUBLE) END AS qty,
        CASE WHEN regexp_full_match(trim(order_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              AND trim(order_date, ' ') >= '0001' THEN TRY_CAST(trim(order_date, ' ') AS DATE) END AS day
    FROM order_exports
)
SELECT medicine_name, date_trunc('month', day)::DATE AS month_start, count(*) AS order_count,
    sum(coalesce(qty, 0)) AS total_qty
FROM typed
WHERE medicine_name <> '' AND day <= DATE '2024-06-30'
GROUP BY ALL
