WITH banded AS (
    SELECT medicine_name, distributor_stock, expiry_date - DATE '2024-12-31' AS days,
        CASE WHEN days > 180 THEN 'over_180' WHEN days > 90 THEN '91-180' WHEN days > 30 THEN '31-90'
            WHEN days >= 0 THEN '0-30' WHEN days < 0 THEN 'expired' ELSE 'unknown' END AS band
    FROM drug_orders
    WHERE stage = 'Dis' AND distributor_stock > 0 AND medicine_name IS NOT NULL
)
SELECT medicine_name, band, count(*) AS order_count, sum(distributor_stock)::BIGINT AS total_stock,
    sum(distributor_stock) / sum(sum(distributor_stock)) OVER (PARTITION BY medicine_name) AS stock_share
FROM banded
GROUP BY medicine_name, band
