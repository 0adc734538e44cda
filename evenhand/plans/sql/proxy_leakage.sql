WITH cells AS (
    SELECT column_name, coalesce(text, '?') AS value, count(*) AS size,
           count(*) FILTER (sex = 'Male') AS men
    FROM (
        SELECT *, if(relationship IN ('Husband', 'Wife'), 'Married', relationship)
                      AS relationship_merged
        FROM census_records
        WHERE sex IN ('Male', 'Female')
    ) UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        workclass, education, marital_status, occupation, relationship, race, native_country,
        relationship_merged))
    GROUP BY ALL
)
SELECT column_name, sum(size)::BIGINT AS n, count(*) AS n_values,
       sum(greatest(men, size - men)) / n AS guess_accuracy,
       greatest(sum(men), sum(size - men)) / n AS baseline_accuracy,
       sum(if(100 * least(men, size - men) <= size, size, 0))::BIGINT AS n_exposed
FROM cells
GROUP BY column_name
