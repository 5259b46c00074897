WITH timed AS (
    SELECT distributor_loc, retailer_loc, coalesce(sale_date < order_date, true) AS defaulted,
        if(defaulted, 0, sale_date - order_date) AS days
    FROM drug_orders
    WHERE distributor_loc IS NOT NULL AND retailer_loc IS NOT NULL
)
SELECT distributor_loc, retailer_loc, count(*) AS order_count,
    count(*) FILTER (defaulted) AS defaulted_orders, avg(days) AS avg_lead_time,
    quantile_cont(days, 0.5) AS median_lead_time, quantile_cont(days, 0.9) AS p90_lead_time
FROM timed
GROUP BY ALL
