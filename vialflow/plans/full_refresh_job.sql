WITH orders AS (
    SELECT medicine_name, retailer_loc, distributor_loc,
        CASE WHEN regexp_full_match(trim(order_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              AND trim(order_date, ' ') >= '0001'
            THEN TRY_CAST(trim(order_date, ' ') AS DATE) END AS ordered,
        CASE WHEN regexp_full_match(trim(expiry_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              AND trim(expiry_date, ' ') >= '0001'
            THEN TRY_CAST(trim(expiry_date, ' ') AS DATE) END AS expires
    FROM order_exports
), places AS (
    SELECT city FROM cities WHERE NOT isnan(latitude) AND NOT isnan(longitude)
)
SELECT 'features' AS output_name, count(*) AS row_count FROM orders
UNION ALL
SELECT 'historical_demand', count(DISTINCT (medicine_name, last_day(ordered)))
FROM orders WHERE medicine_name IS NOT NULL AND ordered <= DATE '2024-06-30'
UNION ALL
SELECT 'demand_models', count(DISTINCT medicine_name) FROM orders WHERE expires IS NOT NULL
UNION ALL
SELECT 'spike_models', count(medicine_name) FROM (
    SELECT medicine_name FROM orders
    GROUP BY ALL
    HAVING count(ordered) >= 12 AND date_diff('month', min(ordered), max(ordered)) + 1 >= 24
)
UNION ALL
SELECT 'expiry_predictions', count(expires - ordered) FROM orders
UNION ALL
SELECT 'heat_points', 2 * count(*)
FROM orders WHERE retailer_loc IN (FROM places) AND distributor_loc IN (FROM places)
UNION ALL
SELECT 'key_figures', count(DISTINCT medicine_name) FROM orders
