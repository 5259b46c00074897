WITH seen AS (
    SELECT DISTINCT unnest(range(5)) AS column_no, coalesce(
        unnest([stage_location, retailer_loc, distributor_loc, manufacturer_loc, rms_loc]), 'missing'
    ) AS location
    FROM drug_orders
), vocabulary AS (
    SELECT *, (row_number() OVER (ORDER BY column_no, location) - 1)::INT AS slot FROM seen
), incoming AS (
    SELECT DISTINCT update_id, unnest(range(5)) AS column_no, coalesce(
        unnest([stage_location, retailer_loc, distributor_loc, manufacturer_loc, rms_loc]), 'missing'
    ) AS location
    FROM order_updates
)
SELECT update_id, (SELECT count(*) FROM vocabulary)::INT AS vector_size,
    coalesce(list(slot ORDER BY slot) FILTER (slot IS NOT NULL), []) AS active_slots
FROM incoming LEFT JOIN vocabulary USING (column_no, location)
GROUP BY update_id
