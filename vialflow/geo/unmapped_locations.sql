WITH used AS (
    SELECT 'retailer' AS role, retailer_loc AS location, order_qty FROM drug_orders
    UNION ALL
    SELECT 'distributor', distributor_loc, order_qty FROM drug_orders
)
SELECT role, coalesce(location, 'missing') AS location_name,
    CASE WHEN location IS NULL THEN 'no_location' WHEN city IS NULL THEN 'not_listed'
        ELSE 'no_coordinates' END AS reason,
    count(*) AS order_count, sum(coalesce(order_qty, 0))::BIGINT AS total_qty
FROM used LEFT JOIN cities ON city = location
WHERE latitude IS NULL OR longitude IS NULL OR isnan(latitude) OR isnan(longitude)
GROUP BY ALL
