-- uses: clean_categories, clean_flags
WITH features AS (
    SELECT source_column AS feature, source_column, 'scaled' AS kind, NULL::VARCHAR AS category,
           avg(number) AS center, stddev_pop(number) AS spread, NULL::BIGINT AS n_ones
    FROM clean_census UNPIVOT (number FOR source_column IN (
        education_num, capital_gain, capital_loss, hours_per_week))
    GROUP BY source_column
    UNION ALL
    SELECT source_column || '_' || category, source_column, 'equals', category, NULL, NULL, count(*)
    FROM clean_categories
    WHERE (source_column, category) != ('sex', 'Female')
    GROUP BY source_column, category
    UNION ALL
    SELECT 'age_binary', 'age', 'above', NULL, median(age), NULL, sum(age_binary)::BIGINT
    FROM clean_flags
)
SELECT row_number() OVER (ORDER BY list_position(
           ['education_num', 'capital_gain', 'capital_loss', 'hours_per_week', 'workclass',
            'education', 'marital_status', 'occupation', 'relationship', 'race', 'sex',
            'native_country', 'age'], source_column), category)::INT - 1 AS feature_no,
       *
FROM features
