-- uses: present_records
-- True and reported answers per person; an answer that is not one of the two is null.
SELECT DISTINCT row_id,
       CASE WHEN age > 35 THEN 'Aged' WHEN age <= 35 THEN 'Young' END AS true_band,
       if(record.sex IN ('Male', 'Female'), record.sex, NULL) AS true_sex,
       if(age_band IN ('Young', 'Aged'), age_band, NULL) AS sent_band,
       if(report.sex IN ('Male', 'Female'), report.sex, NULL) AS sent_sex
FROM private_reports AS report JOIN present_records AS record USING (row_id)
