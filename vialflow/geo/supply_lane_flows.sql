WITH legs AS (
    SELECT order_qty, unnest(['RMS-Man', 'Man-Dis', 'Dis-Ret']) AS leg,
        unnest([rms_loc, manufacturer_loc, distributor_loc]) AS from_loc,
        unnest([manufacturer_loc, distributor_loc, retailer_loc]) AS to_loc
    FROM drug_orders
), on_sphere AS (
    SELECT city, [cos(p) * cos(l), cos(p) * sin(l), sin(p)] AS point
    FROM (
        SELECT city, radians(latitude) AS p, radians(longitude) AS l
        FROM cities
        WHERE isfinite(latitude) AND isfinite(longitude)
    )
)
SELECT leg, from_loc, to_loc, count(*) AS order_count, sum(coalesce(order_qty, 0))::BIGINT AS total_qty,
    2 * 6371 * asin(list_distance(a.point, b.point) / 2) AS distance_km
FROM legs LEFT JOIN on_sphere a ON a.city = from_loc LEFT JOIN on_sphere b ON b.city = to_loc
WHERE from_loc IS NOT NULL AND to_loc IS NOT NULL
GROUP BY ALL
