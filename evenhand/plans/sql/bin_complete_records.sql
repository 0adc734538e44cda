-- uses: present_records
SELECT row_id,
       CASE WHEN age > 16 AND age <= 35 THEN 'Young'
            WHEN age > 35 AND age <= 90 THEN 'Aged' END AS age_band,
       workclass, education, occupation,
       if(relationship IN ('Husband', 'Wife'), 'Married', relationship) AS relationship,
       race, sex, capital_gain::BIGINT AS capital_gain, capital_loss::BIGINT AS capital_loss,
       CASE WHEN hours_per_week <= 0.9 THEN NULL
            WHEN hours_per_week <= 25 THEN 'PartTime'
            WHEN hours_per_week <= 39 THEN 'MidTime'
            WHEN hours_per_week <= 40 THEN 'FullTime'
            WHEN hours_per_week <= 55 THEN 'OverTime'
            WHEN hours_per_week <= 100 THEN 'BrainDrain' END AS hours_band,
       native_country,
       CASE income WHEN '>50K' THEN 1 WHEN '<=50K' THEN 0 END AS label
FROM present_records
WHERE COLUMNS(* EXCLUDE (fnlwgt, education_num, marital_status)) IS NOT NULL
