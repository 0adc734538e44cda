-- Delivered lines with their fields, missing ones as null, and their status.
WITH cut AS (
    SELECT *, CASE WHEN file_name LIKE '%.data' THEN string_split(line_text, ', ')
                   ELSE [if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
                         FOR field IN regexp_extract_all(line_text || ',',
                                                         '("(?:[^"]|"")*"|[^,]*),', 1)]
              END AS texts
    FROM census_lines
), marked AS (
    SELECT *, [if(text IN ('', '?', 'NA', 'N/A', 'NaN', 'NULL', 'null', 'None'), NULL, text)
               FOR text IN texts] AS fields
    FROM cut
)
SELECT line_id, file_name, line_no, fields,
       CASE WHEN file_name LIKE '%.csv' AND line_no = 1 THEN 'header'
            WHEN regexp_full_match(line_text, ' *') THEN 'blank'
            WHEN len(fields) != 15 THEN 'wrong_width'
            WHEN list_bool_or([NOT regexp_full_match(field, '-?[0-9]+(\.[0-9]+)?')
                               FOR field IN list_select(fields, [1, 3, 5, 11, 12, 13])])
                THEN 'bad_number'
            WHEN list_count(fields) < 15 THEN 'incomplete'
            ELSE 'complete' END AS status
FROM marked
