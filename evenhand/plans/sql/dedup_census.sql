-- uses: present_records
SELECT min(row_id) AS row_id, age, workclass, education, education_num, marital_status, occupation,
       relationship, race, sex, capital_gain, capital_loss, hours_per_week, native_country, income,
       count(*) AS n_copies
FROM present_records
GROUP BY ALL
