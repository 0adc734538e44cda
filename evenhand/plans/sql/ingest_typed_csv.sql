-- uses: typed_lines
SELECT * EXCLUDE (file_name) FROM typed_lines WHERE file_name LIKE '%.csv'
