-- uses: audit_table, record_cells
WITH texts AS (
    SELECT row_id, column_name, coalesce(text, '?') AS value
    FROM record_cells
    WHERE column_name NOT IN ('age', 'education_num', 'capital_gain', 'capital_loss',
                              'hours_per_week')
), audited AS (
    SELECT *, count(*) OVER (PARTITION BY model_id) AS all_rows,
           count(*) FILTER (wrong) OVER (PARTITION BY model_id) AS all_errors
    FROM audit_table
), slices AS (
    SELECT model_id, a.column_name AS column_a, a.value AS value_a, b.column_name AS column_b,
           b.value AS value_b, count(*) AS n, count(*) FILTER (wrong) AS n_errors,
           n_errors / n AS error_rate,
           (n_errors * all_rows - n * all_errors) / all_rows AS excess_errors
    FROM audited JOIN texts AS a USING (row_id) JOIN texts AS b USING (row_id)
    WHERE a.column_name < b.column_name
    GROUP BY model_id, column_a, value_a, column_b, value_b, all_rows, all_errors
)
SELECT model_id,
       row_number() OVER (PARTITION BY model_id
                          ORDER BY excess_errors DESC, column_a, column_b, value_a, value_b)::INT
           AS slice_rank,
       * EXCLUDE (model_id)
FROM slices
QUALIFY slice_rank <= 20
