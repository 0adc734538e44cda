-- uses: upsert_current_scores, present_records
WITH scores AS (
    SELECT score_id, model_id, row_id, p1, count(*) AS copies FROM score_log GROUP BY ALL
), classed AS (
    SELECT model_id, copies,
           CASE WHEN p1 IS NULL OR isnan(p1) OR p1 < 0 OR p1 > 1 THEN 'bad_p1'
                WHEN score_id NOT IN (SELECT score_id FROM upsert_current_scores) THEN 'superseded'
                WHEN recorded_at IS NULL THEN 'unknown_row'
                WHEN label IS NULL THEN 'no_label'
                ELSE 'audited' END AS class
    FROM scores LEFT JOIN present_records USING (row_id)
)
SELECT model_id, model_name, sum(copies)::BIGINT AS n_rows, sum(copies - 1)::BIGINT AS n_repeats,
       count(*) FILTER (class = 'bad_p1') AS n_bad_p1,
       count(*) FILTER (class = 'superseded') AS n_superseded,
       count(*) FILTER (class = 'unknown_row') AS n_unknown_row,
       count(*) FILTER (class = 'no_label') AS n_no_label,
       count(*) FILTER (class = 'audited') AS n_audited
FROM classed LEFT JOIN model_registry USING (model_id)
GROUP BY ALL
