WITH labels AS (
    SELECT expiry_date - order_date AS days,
        unnest(['medicine_name', 'manufacturer_loc', 'rms_loc']) AS baseline,
        unnest([medicine_name, manufacturer_loc, rms_loc]) AS member
    FROM drug_orders
    WHERE days IS NOT NULL
), errors AS (
    SELECT *, days - avg(days) OVER (PARTITION BY baseline, member) AS e FROM labels
)
SELECT baseline, count(*) AS row_count, avg(e * e) AS mse, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae,
    1 - avg(e * e) / nullif(var_pop(days), 0) AS r2
FROM errors
GROUP BY ALL
