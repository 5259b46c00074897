WITH used AS (
    SELECT stage, stage_location, coalesce(days_in_stage, 0) AS days,
        avg(coalesce(days_in_stage, 0)) OVER (PARTITION BY stage) AS stage_days
    FROM drug_orders
    WHERE stage IN ('RMS', 'Man', 'Dis', 'Ret') AND stage_location IS NOT NULL
)
SELECT stage, stage_location, count(*) AS order_count, avg(days) AS avg_days, median(days) AS median_days,
    max(days) AS max_days, avg(days) / nullif(any_value(stage_days), 0) AS ratio_to_stage
FROM used
GROUP BY ALL
