WITH split AS (
    SELECT file_id, line_no, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
        CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN list_transform(
            regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda field: if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
        ) END AS fields
    FROM order_csv_lines
), headers AS (
    SELECT file_id, list_transform(fields, lambda name: trim(name, ' ')) AS names FROM split WHERE is_header
)
SELECT file_id,
    CASE WHEN names IS NULL THEN 'malformed_header'
        WHEN NOT list_has_all(names, ['Order Date', 'Expiry Date']) THEN 'required_column_absent'
        WHEN fields IS NULL THEN 'malformed_line'
        WHEN len(fields) < len(names) THEN 'too_few_fields'
        WHEN len(fields) > len(names) THEN 'too_many_fields' END AS reason,
    count(*) AS line_count, min(line_no) AS first_line_no
FROM split JOIN headers USING (file_id)
WHERE NOT is_header AND reason IS NOT NULL
GROUP BY ALL
