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
), first_seen AS (
    SELECT export_id,
        min(export_id) OVER (PARTITION BY rms_loc) AS rms,
        min(export_id) OVER (PARTITION BY manufacturer_loc) AS man,
        min(export_id) OVER (PARTITION BY distributor_loc) AS dis,
        min(export_id) OVER (PARTITION BY retailer_loc) AS ret
    FROM order_exports
)
SELECT export_id,
    coalesce(order_qty - coalesce(distributor_stock, 0), 0) AS order_shortfall,
    coalesce(distributor_stock / if(days_to_expiry = 0, 1, days_to_expiry), 0) AS expiry_risk_score,
    coalesce(sales_qty / if(order_qty = 0, 1, order_qty), 0) AS turnover_ratio,
    coalesce(sale_date - order_date, 0)::INT AS supply_chain_velocity,
    coalesce(days_in_stage, 0) AS stage_transition_time,
    greatest(coalesce(distributor_stock - 10000, 0), 0) AS time_to_critical,
    coalesce(days_to_expiry / if(sales_qty = 0, 1, sales_qty) * order_qty, 0) AS predicted_expiry_waste,
    coalesce(abs(distributor_stock - order_qty), 0) AS anomaly_score,
    greatest(coalesce(sale_date - order_date, 0), 0)::INT AS lead_time,
    'RMS-' || dense_rank() OVER (ORDER BY rms) AS rms_id,
    'MAN-' || dense_rank() OVER (ORDER BY man) AS manufacturer_id,
    'DIS-' || dense_rank() OVER (ORDER BY dis) AS distributor_id,
    'RET-' || dense_rank() OVER (ORDER BY ret) AS retailer_id
FROM typed JOIN first_seen USING (export_id)
