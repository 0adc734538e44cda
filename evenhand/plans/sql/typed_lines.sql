-- uses: checked_lines
-- The accepted lines of both dialects, typed.
SELECT line_id, file_name, fields[1]::DOUBLE AS age, fields[2] AS workclass,
       fields[3]::DOUBLE AS fnlwgt, fields[4] AS education, fields[5]::DOUBLE AS education_num,
       fields[6] AS marital_status, fields[7] AS occupation, fields[8] AS relationship,
       fields[9] AS race, fields[10] AS sex, fields[11]::DOUBLE AS capital_gain,
       fields[12]::DOUBLE AS capital_loss, fields[13]::DOUBLE AS hours_per_week,
       fields[14] AS native_country, fields[15] AS income
FROM checked_lines
WHERE status IN ('complete', 'incomplete')
