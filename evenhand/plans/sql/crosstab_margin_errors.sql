-- uses: crosstab_cell_errors
WITH totals AS (
    SELECT attribute, category, sum(n_original)::BIGINT AS n_original,
           sum(n_private)::BIGINT AS n_private
    FROM crosstab_cell_errors UNPIVOT (category FOR attribute IN (age_band, sex))
    GROUP BY ALL
)
SELECT *, n_private - n_original AS signed_error,
       100 * signed_error / nullif(n_original, 0) AS error_pct, abs(error_pct) <= 10 AS within_limit
FROM totals
