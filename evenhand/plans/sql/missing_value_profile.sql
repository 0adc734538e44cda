-- uses: present_records
SELECT column_name, n_rows, n_rows - n_present AS n_missing,
       (n_rows - n_present) / nullif(n_rows, 0) AS missing_share
FROM (
    UNPIVOT (
        SELECT count(*) AS n_rows, count(COLUMNS(* EXCLUDE (row_id, recorded_at, label, sex_male)))
        FROM present_records
    ) ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME column_name VALUE n_present
)
