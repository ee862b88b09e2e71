-- One row per distinct (file_name, row_no) of the landed CSV drop rows.
SELECT DISTINCT ON (file_name, row_no)
       file_name, row_no, landed_at, event_id, company_name, category, severity,
       confidence, published_at, country, source, description
FROM csv_rows
ORDER BY file_name, row_no
