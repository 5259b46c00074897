WITH winners AS (
    SELECT * FROM order_updates
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT * EXCLUDE (update_id, changed_at), update_id AS last_update_id,
    if(row_id IN (SELECT row_id FROM drug_orders), 'updated', 'inserted') AS change_kind
FROM winners
UNION ALL BY NAME
SELECT * EXCLUDE (received_at), 'unchanged' AS change_kind FROM drug_orders ANTI JOIN winners USING (row_id)
