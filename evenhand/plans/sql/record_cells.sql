-- uses: present_records
-- One row per record and attribute.
SELECT row_id, column_name, text, NULL::DOUBLE AS number
FROM present_records UNPIVOT INCLUDE NULLS (text FOR column_name IN (
    workclass, education, marital_status, occupation, relationship, race, sex, native_country))
UNION ALL
SELECT row_id, column_name, NULL, number
FROM present_records UNPIVOT INCLUDE NULLS (number FOR column_name IN (
    age, education_num, capital_gain, capital_loss, hours_per_week))
