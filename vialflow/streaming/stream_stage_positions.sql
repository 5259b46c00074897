WITH winners AS (
    SELECT * FROM order_updates
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT coalesce(stage, 'missing') AS stage, coalesce(stage_location, 'missing') AS stage_location,
    count(*) AS order_count, sum(coalesce(order_qty, 0))::BIGINT AS total_qty
FROM winners
GROUP BY 1, 2
