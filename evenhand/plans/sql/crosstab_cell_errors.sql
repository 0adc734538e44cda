-- uses: answer_pairs
WITH pairs AS (FROM answer_pairs WHERE COLUMNS(*) IS NOT NULL), counts AS (
    SELECT age_band, sex,
           (SELECT count(*) FROM pairs WHERE true_band = age_band AND true_sex = sex) AS n_original,
           (SELECT count(*) FROM pairs WHERE sent_band = age_band AND sent_sex = sex) AS n_private
    FROM (VALUES ('Young', 'Male'), ('Young', 'Female'), ('Aged', 'Male'), ('Aged', 'Female'))
        AS cells(age_band, sex)
)
SELECT *, n_private - n_original AS signed_error,
       100 * signed_error / nullif(n_original, 0) AS error_pct
FROM counts
