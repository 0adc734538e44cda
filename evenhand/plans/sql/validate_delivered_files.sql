-- uses: checked_lines
SELECT file_name, count(*) AS n_lines,
       count(*) FILTER (status = 'header') AS n_header,
       count(*) FILTER (status = 'blank') AS n_blank,
       count(*) FILTER (status = 'wrong_width') AS n_wrong_width,
       count(*) FILTER (status = 'bad_number') AS n_bad_number,
       count(*) FILTER (status = 'incomplete') AS n_incomplete,
       count(*) FILTER (status = 'complete') AS n_complete,
       min(line_no) FILTER (status IN ('wrong_width', 'bad_number')) AS first_bad_line
FROM checked_lines
GROUP BY file_name
