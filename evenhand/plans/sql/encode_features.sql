-- uses: feature_catalog
WITH positions AS (
    SELECT row_id, list(feature_no ORDER BY feature_no) AS ones
    FROM clean_categories JOIN feature_catalog USING (source_column, category)
    GROUP BY row_id
)
SELECT row_id,
       coalesce((education_num - avg(education_num) OVER ())
                / nullif(stddev_pop(education_num) OVER (), 0), 0) AS education_num_z,
       coalesce((capital_gain - avg(capital_gain) OVER ())
                / nullif(stddev_pop(capital_gain) OVER (), 0), 0) AS capital_gain_z,
       coalesce((capital_loss - avg(capital_loss) OVER ())
                / nullif(stddev_pop(capital_loss) OVER (), 0), 0) AS capital_loss_z,
       coalesce((hours_per_week - avg(hours_per_week) OVER ())
                / nullif(stddev_pop(hours_per_week) OVER (), 0), 0) AS hours_per_week_z,
       ones, age_binary, (SELECT count(*)::INT FROM feature_catalog) AS n_features, income_class
FROM clean_flags JOIN positions USING (row_id)
