-- uses: audit_table, record_cells
SELECT model_id, column_name, coalesce(text, '?') AS slice_value,
       count(*) FILTER (privileged = 1) AS n_privileged,
       count(*) FILTER (privileged = 0) AS n_unprivileged,
       avg(prediction) FILTER (privileged = 1) AS rate_privileged,
       avg(prediction) FILTER (privileged = 0) AS rate_unprivileged,
       rate_unprivileged / nullif(rate_privileged, 0) AS disparate_impact,
       rate_unprivileged - rate_privileged AS parity_difference
FROM (SELECT *, sex_male AS privileged FROM audit_table) JOIN record_cells USING (row_id)
WHERE privileged IS NOT NULL
  AND column_name IN ('workclass', 'education', 'marital_status', 'occupation', 'relationship',
                      'race', 'native_country')
GROUP BY model_id, column_name, slice_value
