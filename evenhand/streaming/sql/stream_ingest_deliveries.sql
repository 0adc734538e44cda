-- uses: typed_lines
SELECT min(line_id) AS line_id, * EXCLUDE (line_id, file_name, fnlwgt), count(*) AS n_copies
FROM typed_lines
GROUP BY ALL
