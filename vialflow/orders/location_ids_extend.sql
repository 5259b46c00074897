WITH sightings AS (
    SELECT row_id, unnest(['RMS', 'MAN', 'DIS', 'RET']) AS role,
        unnest([rms_loc, manufacturer_loc, distributor_loc, retailer_loc]) AS location_name
    FROM drug_orders
    UNION ALL BY NAME
    SELECT update_id, unnest(['RMS', 'MAN', 'DIS', 'RET']) AS role,
        unnest([rms_loc, manufacturer_loc, distributor_loc, retailer_loc]) AS location_name
    FROM order_updates
)
SELECT role || '-' || row_number() OVER in_order AS location_id,
    role, location_name, min(row_id) IS NULL AS is_new
FROM sightings
GROUP BY role, location_name
WINDOW in_order AS (PARTITION BY role ORDER BY min(row_id) NULLS LAST, min(update_id))
