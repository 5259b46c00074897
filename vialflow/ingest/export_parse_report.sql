WITH cells AS (
    SELECT export_id, column_name, text,
        CASE WHEN regexp_full_match(trim(text, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(TRY_CAST(text AS DOUBLE)) THEN TRY_CAST(text AS DOUBLE) END AS number,
        CASE WHEN regexp_full_match(trim(text, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              AND trim(text, ' ') >= '0001' THEN TRY_CAST(trim(text, ' ') AS DATE) END AS day
    FROM order_exports UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        order_qty, days_in_stage, days_to_expiry, distributor_stock, sales_qty, order_date, expiry_date,
        sale_date
    ))
), judged AS (
    SELECT column_name, coalesce(trim(text, ' '), '') AS text,
        if(column_name LIKE '%date', day IS NOT NULL, number IS NOT NULL) AS parsed, count(*) AS copies
    FROM cells
    GROUP BY 1, 2, 3
)
SELECT column_name,
    sum(if(text = '', copies, 0))::BIGINT AS missing_count,
    sum(if(parsed, copies, 0))::BIGINT AS parsed_count,
    sum(if(text != '' AND NOT parsed, copies, 0))::BIGINT AS bad_count,
    first(text ORDER BY copies DESC, text) FILTER (text != '' AND NOT parsed) AS commonest_bad_value
FROM judged
GROUP BY ALL
