WITH sent AS (
    SELECT order_id, count(*) AS row_count, min(row_id) AS first_row_id, sum(order_qty) AS qty
    FROM drug_orders
    GROUP BY ALL
), meant AS (
    SELECT order_id, count(*) AS distinct_records, sum(order_qty) AS qty
    FROM (SELECT DISTINCT * EXCLUDE (row_id, received_at) FROM drug_orders)
    GROUP BY ALL
)
SELECT order_id, row_count, distinct_records, first_row_id,
    CASE distinct_records WHEN 1 THEN 'resent' WHEN row_count THEN 'reused' ELSE 'both' END AS kind,
    coalesce(sent.qty - meant.qty, 0)::BIGINT AS surplus_qty
FROM sent JOIN meant USING (order_id)
WHERE row_count > 1
