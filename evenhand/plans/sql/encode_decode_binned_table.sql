-- uses: bin_complete_records
WITH labelled AS (
    SELECT * FROM bin_complete_records WHERE label IS NOT NULL
), cells AS (
    SELECT row_id, unnest(range(9)) AS block,
           unnest([age_band, workclass, education, occupation, relationship, race, sex, hours_band,
                   native_country]) AS text
    FROM labelled
), indicators AS (
    SELECT row_id, list((text IS NOT DISTINCT FROM level)::DOUBLE ORDER BY block, level) AS bits
    FROM cells JOIN (SELECT DISTINCT block, text AS level FROM cells WHERE text IS NOT NULL)
        USING (block)
    GROUP BY row_id
)
SELECT row_id, bits || [capital_gain, capital_loss, label]::DOUBLE[] AS encoded,
       labelled.* EXCLUDE (row_id)
FROM labelled JOIN indicators USING (row_id)
