WITH cut AS (
    SELECT line_id, line_no, if(file_name LIKE '%.csv', 'csv', 'data') AS dialect,
           string_split(line_text, if(dialect = 'csv', ',', ', ')) AS fields
    FROM census_lines
)
SELECT line_id, dialect, fields[1] AS age, fields[2] AS workclass, fields[4] AS education,
       fields[7] AS occupation, fields[8] AS relationship, fields[9] AS race, fields[10] AS sex,
       fields[11] AS capital_gain, fields[12] AS capital_loss, fields[13] AS hours_per_week,
       fields[14] AS native_country, fields[15] AS income
FROM cut
WHERE len(fields) = 15 AND (dialect = 'data' OR line_no > 1)
