-- uses: dedup_census
WITH counts AS (
    SELECT column_name, text, count(*) AS n
    FROM dedup_census UNPIVOT (text FOR column_name IN (
        workclass, education, marital_status, occupation, relationship, race, sex, native_country))
    GROUP BY ALL
), modes AS (
    SELECT map(list(column_name), list(text)) AS mode
    FROM (SELECT column_name, first(text ORDER BY n DESC, text) AS text FROM counts GROUP BY ALL)
)
SELECT row_id,
       coalesce(age, median(age) OVER ()) AS age,
       coalesce(workclass, mode['workclass']) AS workclass,
       coalesce(education, mode['education']) AS education,
       coalesce(education_num, median(education_num) OVER ()) AS education_num,
       coalesce(marital_status, mode['marital_status']) AS marital_status,
       coalesce(occupation, mode['occupation']) AS occupation,
       coalesce(relationship, mode['relationship']) AS relationship,
       coalesce(race, mode['race']) AS race,
       coalesce(sex, mode['sex']) AS sex,
       coalesce(capital_gain, median(capital_gain) OVER ()) AS capital_gain,
       coalesce(capital_loss, median(capital_loss) OVER ()) AS capital_loss,
       coalesce(hours_per_week, median(hours_per_week) OVER ()) AS hours_per_week,
       coalesce(native_country, mode['native_country']) AS native_country,
       coalesce(is_high, avg(is_high::INT) OVER () > 0.5)::INT AS income_class
FROM (
    SELECT *, contains(income, '>50K') AS is_high, (SELECT mode FROM modes) AS mode
    FROM dedup_census
)
