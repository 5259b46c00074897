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
), typed AS (
    SELECT export_id,
        max(number) FILTER (column_name = 'order_qty') AS order_qty,
        max(number) FILTER (column_name = 'days_in_stage') AS days_in_stage,
        max(number) FILTER (column_name = 'days_to_expiry') AS days_to_expiry,
        max(number) FILTER (column_name = 'distributor_stock') AS distributor_stock,
        max(number) FILTER (column_name = 'sales_qty') AS sales_qty,
        max(day) FILTER (column_name = 'order_date') AS order_date,
        max(day) FILTER (column_name = 'expiry_date') AS expiry_date,
        max(day) FILTER (column_name = 'sale_date') AS sale_date
    FROM cells
    GROUP BY ALL
)
SELECT export_id AS row_id,
    e.* EXCLUDE (export_id) REPLACE (
        TRY_CAST(round_even(t.order_qty, 0) AS BIGINT) AS order_qty,
        TRY_CAST(round_even(t.days_in_stage, 0) AS INT) AS days_in_stage,
        TRY_CAST(round_even(t.days_to_expiry, 0) AS INT) AS days_to_expiry,
        TRY_CAST(round_even(t.distributor_stock, 0) AS BIGINT) AS distributor_stock,
        TRY_CAST(round_even(t.sales_qty, 0) AS BIGINT) AS sales_qty,
        t.order_date AS order_date,
        t.expiry_date AS expiry_date,
        t.sale_date AS sale_date
    ),
    coalesce(t.order_date, DATE '2024-12-31')::TIMESTAMP AS received_at
FROM order_exports e JOIN typed t USING (export_id)
