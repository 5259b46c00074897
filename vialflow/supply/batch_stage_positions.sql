SELECT medicine_name, expiry_date, batch_number,
    coalesce(sum(order_qty) FILTER (stage = 'RMS'), 0)::BIGINT AS rms_qty,
    coalesce(sum(order_qty) FILTER (stage = 'Man'), 0)::BIGINT AS man_qty,
    coalesce(sum(order_qty) FILTER (stage = 'Dis'), 0)::BIGINT AS dis_qty,
    coalesce(sum(order_qty) FILTER (stage = 'Ret'), 0)::BIGINT AS ret_qty,
    (coalesce(sum(order_qty), 0) - rms_qty - man_qty - dis_qty - ret_qty)::BIGINT AS other_qty,
    list_sort(list_distinct(list(if(stage = 'Ret', retailer_loc, NULL)))) AS retail_cities
FROM drug_orders
WHERE medicine_name IS NOT NULL AND expiry_date IS NOT NULL AND batch_number IS NOT NULL
GROUP BY medicine_name, expiry_date, batch_number
