WITH split AS (
    SELECT file_id, line_no, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
        CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN list_transform(
            regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda field: if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
        ) END AS fields
    FROM order_csv_lines
), headers AS (
    SELECT file_id, list_transform(fields, lambda name: trim(name, ' ')) AS names FROM split WHERE is_header
), checked AS (
    SELECT file_id, names, list_filter([
        'Medicine ID', 'Order ID', 'Name', 'Description', 'Batch Number', 'Order Date',
        'Quantity of Order', 'Current Stage', 'Current Stage Location', 'Days in Current Stage',
        'Expiry Date', 'Days to Expiry', 'Retailer Location', 'Distributor Location',
        'Manufacturer Location', 'Raw Material Supplier Location', 'Stock at Distributor',
        'Stock Status', 'Sales Quantity', 'Sale Date'
    ], lambda name: NOT list_contains(names, name)) AS absent
    FROM headers
    WHERE names IS NOT NULL
)
SELECT file_id, data_lines, len(names)::INT AS column_count,
    CASE WHEN names IS NOT NULL THEN coalesce(array_to_string(absent, '|'), '') END AS missing_columns,
    (len(names) - 20 + len(absent))::INT AS surplus_columns,
    CASE WHEN names IS NULL THEN 'malformed'
        WHEN list_has_any(absent, ['Order Date', 'Expiry Date']) THEN 'rejected'
        WHEN len(absent) > 0 THEN 'partial'
        ELSE 'complete' END AS status
FROM (SELECT file_id, count(*) - 1 AS data_lines FROM order_csv_lines GROUP BY ALL)
LEFT JOIN checked USING (file_id)
