WITH features AS (
    SELECT *,
        coalesce(order_qty - coalesce(distributor_stock, 0), 0) AS order_shortfall,
        coalesce(distributor_stock / if(days_to_expiry = 0, 1, days_to_expiry), 0) AS expiry_risk_score,
        coalesce(sales_qty / if(order_qty = 0, 1, order_qty), 0) AS turnover_ratio,
        coalesce(sale_date - order_date, 0)::INT AS supply_chain_velocity,
        coalesce(days_in_stage, 0) AS stage_transition_time,
        greatest(coalesce(distributor_stock - 10000, 0), 0) AS time_to_critical,
        coalesce(days_to_expiry / if(sales_qty = 0, 1, sales_qty) * order_qty, 0) AS predicted_expiry_waste,
        coalesce(abs(distributor_stock - order_qty), 0) AS anomaly_score,
        greatest(coalesce(sale_date - order_date, 0), 0)::INT AS lead_time
    FROM drug_orders
)
SELECT row_id, (expiry_date - order_date)::INT AS shelf_life_days,
    coalesce(days_in_stage, 0)::DOUBLE AS days_in_stage,
    coalesce(order_qty, 0)::DOUBLE AS order_qty,
    coalesce(distributor_stock, 0)::DOUBLE AS distributor_stock,
    lead_time::DOUBLE AS lead_time,
    expiry_risk_score,
    anomaly_score::DOUBLE AS anomaly_score,
    turnover_ratio,
    supply_chain_velocity::DOUBLE AS supply_chain_velocity,
    stage_transition_time::DOUBLE AS stage_transition_time,
    time_to_critical::DOUBLE AS time_to_critical,
    coalesce(sales_qty, 0) / (coalesce(distributor_stock, 0)::DOUBLE + 1e-9) AS stock_turnover_rate,
    coalesce(sale_date - order_date, (SELECT median(sale_date - order_date) FROM drug_orders), 0)
        AS time_since_sale
FROM features
WHERE order_date IS NOT NULL AND expiry_date IS NOT NULL
