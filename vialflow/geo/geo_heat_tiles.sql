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
), zoomed AS (
    SELECT *, radians(least(greatest(latitude, -85), 85)) AS p, unnest([3, 5, 7]) AS zoom
    FROM points
    WHERE medicine_name IS NOT NULL
), tiled AS (
    SELECT *, 2 ** zoom AS n, floor(n * (longitude + 180) / 360) AS x,
        floor(n * (1 - ln(tan(p) + 1 / cos(p)) / pi()) / 2) AS y
    FROM zoomed
)
SELECT medicine_name, zoom, least(greatest(x, 0), n - 1)::INT AS tile_x,
    least(greatest(y, 0), n - 1)::INT AS tile_y, count(*) AS point_count, sum(weight)::BIGINT AS total_weight
FROM tiled
GROUP BY ALL
