WITH split AS (
    SELECT file_id, line_no, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
        CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN list_transform(
            regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda field: if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
        ) END AS fields
    FROM order_csv_lines
), headers AS (
    SELECT file_id, list_transform(fields, lambda name: trim(name, ' ')) AS names FROM split WHERE is_header
), texts AS (
    SELECT file_id, line_no, names, unnest(names) AS name, generate_subscripts(names, 1) AS position,
        nullif(unnest(fields), '') AS text
    FROM split JOIN headers USING (file_id)
    WHERE NOT is_header AND len(fields) = len(names) AND list_has_all(names, ['Order Date', 'Expiry Date'])
), cells AS (
    SELECT file_id, line_no, name, text,
        CASE WHEN regexp_full_match(trim(text, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(TRY_CAST(text AS DOUBLE)) THEN TRY_CAST(text AS DOUBLE) END AS number,
        CASE WHEN regexp_full_match(trim(text, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              AND trim(text, ' ') >= '0001' THEN TRY_CAST(trim(text, ' ') AS DATE) END AS day
    FROM texts
    WHERE position = list_position(names, name)
)
SELECT file_id, line_no,
    max(text) FILTER (name = 'Medicine ID') AS medicine_id,
    max(text) FILTER (name = 'Order ID') AS order_id,
    max(text) FILTER (name = 'Name') AS medicine_name,
    max(text) FILTER (name = 'Description') AS description,
    max(text) FILTER (name = 'Batch Number') AS batch_number,
    max(day) FILTER (name = 'Order Date') AS order_date,
    max(number) FILTER (name = 'Quantity of Order') AS order_qty,
    max(text) FILTER (name = 'Current Stage') AS stage,
    max(text) FILTER (name = 'Current Stage Location') AS stage_location,
    max(number) FILTER (name = 'Days in Current Stage') AS days_in_stage,
    max(day) FILTER (name = 'Expiry Date') AS expiry_date,
    max(number) FILTER (name = 'Days to Expiry') AS days_to_expiry,
    max(text) FILTER (name = 'Retailer Location') AS retailer_loc,
    max(text) FILTER (name = 'Distributor Location') AS distributor_loc,
    max(text) FILTER (name = 'Manufacturer Location') AS manufacturer_loc,
    max(text) FILTER (name = 'Raw Material Supplier Location') AS rms_loc,
    max(number) FILTER (name = 'Stock at Distributor') AS distributor_stock,
    max(text) FILTER (name = 'Stock Status') AS stock_status,
    max(number) FILTER (name = 'Sales Quantity') AS sales_qty,
    max(day) FILTER (name = 'Sale Date') AS sale_date
FROM cells
GROUP BY ALL
