WITH places AS (
    SELECT * FROM cities WHERE NOT isnan(latitude) AND NOT isnan(longitude)
), kept AS (
    SELECT row_id, medicine_name, received_at, retailer_loc, distributor_loc, coalesce(order_qty, 0) AS weight
    FROM drug_orders
    WHERE retailer_loc IN (SELECT city FROM places) AND distributor_loc IN (SELECT city FROM places)
), points AS (
    SELECT *, 'retailer' AS role FROM kept JOIN places ON city = retailer_loc
    UNION ALL
    SELECT *, 'distributor' FROM kept JOIN places ON city = distributor_loc
)
SELECT received_at::DATE - days_back AS window_start, city, latitude, longitude,
    count(*) AS point_count, sum(weight)::BIGINT AS total_weight
FROM (SELECT *, unnest(range(7))::INT AS days_back FROM points)
GROUP BY ALL
