WITH sightings AS (
    SELECT row_id, unnest(['RMS', 'MAN', 'DIS', 'RET']) AS role,
        unnest([rms_loc, manufacturer_loc, distributor_loc, retailer_loc]) AS location_name
    FROM drug_orders
)
SELECT role || '-' || row_number() OVER (PARTITION BY role ORDER BY min(row_id)) AS location_id,
    role, location_name, min(row_id) AS first_row_id, count(*) AS order_count
FROM sightings
GROUP BY role, location_name
