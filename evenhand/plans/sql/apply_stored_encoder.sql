-- uses: feature_values
WITH sparse AS (
    SELECT model_id, row_id,
           list(feature_no ORDER BY feature_no) FILTER (feature_value != 0) AS nos,
           list(feature_value ORDER BY feature_no) FILTER (feature_value != 0) AS amounts
    FROM feature_values
    GROUP BY ALL
), unmatched AS (
    SELECT model_id, row_id, column_name
    FROM record_cells JOIN model_features ON column_name = source_column
    WHERE text IS NOT NULL AND (column_name, text) != ('sex', 'Female')
    GROUP BY ALL
    HAVING NOT bool_or(text = category)
), unseen AS (
    SELECT model_id, row_id, list(column_name ORDER BY column_name) AS names
    FROM unmatched
    GROUP BY ALL
)
SELECT model_id, row_id, coalesce(nos, []) AS feature_nos, coalesce(amounts, []) AS feature_values,
       coalesce(names, []) AS unseen_columns
FROM sparse LEFT JOIN unseen USING (model_id, row_id)
