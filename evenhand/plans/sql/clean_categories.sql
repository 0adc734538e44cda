-- uses: clean_census
-- One row per cleaned record and text attribute.
SELECT row_id, source_column, category
FROM clean_census UNPIVOT (category FOR source_column IN (
    workclass, education, marital_status, occupation, relationship, race, sex, native_country))
