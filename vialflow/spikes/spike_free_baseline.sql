WITH RECURSIVE sized AS (
    SELECT * REPLACE (coalesce(order_qty, 0) AS order_qty) FROM drug_orders WHERE medicine_name IS NOT NULL
), remains AS (
    SELECT medicine_name, count(*) AS order_count, 0 AS rounds, list(order_qty) AS kept
    FROM sized
    GROUP BY medicine_name
    UNION ALL
    SELECT medicine_name, order_count, rounds + 1, list_filter(kept, lambda qty: qty <= threshold)
    FROM (SELECT *, list_avg(kept) + 2 * list_stddev_samp(kept) AS threshold FROM remains)
    WHERE list_max(kept) > threshold
)
SELECT medicine_name, order_count, len(kept) AS kept_orders, rounds, list_avg(kept) AS baseline_mean,
    list_stddev_samp(kept) AS baseline_std, list_max(kept) AS max_kept_qty
FROM remains
QUALIFY rounds = max(rounds) OVER (PARTITION BY medicine_name)
