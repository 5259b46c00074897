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
), summed AS (
    SELECT latitude, longitude, count(*) AS point_count,
        sum(if(role = 'retailer', weight, 0))::BIGINT AS retailer_weight,
        sum(if(role = 'distributor', weight, 0))::BIGINT AS distributor_weight,
        sum(weight)::BIGINT AS total_weight
    FROM points
    GROUP BY ALL
)
SELECT *, total_weight / (SELECT max(total_weight) FROM summed WHERE total_weight > 0) AS intensity
FROM summed
