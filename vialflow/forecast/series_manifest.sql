SELECT medicine_name, count(order_date) AS order_count, count(*) - count(order_date) AS undated_orders,
    date_trunc('month', min(order_date))::DATE AS first_month,
    date_trunc('month', max(order_date))::DATE AS last_month,
    coalesce(date_diff('month', first_month, last_month) + 1, 0)::INT AS month_count,
    CASE WHEN order_count < 12 THEN 'too_few_orders' WHEN month_count < 24 THEN 'short_history'
        ELSE 'ready' END AS status
FROM drug_orders
WHERE medicine_name IS NOT NULL
GROUP BY medicine_name
