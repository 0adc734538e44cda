-- Census records with missing values as null, the 0/1 label and the flag for men.
SELECT *, contains(income, '>50K')::INT AS label, (sex = 'Male')::INT AS sex_male
FROM (
    SELECT row_id,
           if(isnan(age), NULL, age) AS age,
           if(isnan(fnlwgt), NULL, fnlwgt) AS fnlwgt,
           if(isnan(education_num), NULL, education_num) AS education_num,
           if(isnan(capital_gain), NULL, capital_gain) AS capital_gain,
           if(isnan(capital_loss), NULL, capital_loss) AS capital_loss,
           if(isnan(hours_per_week), NULL, hours_per_week) AS hours_per_week,
           nullif(COLUMNS('^(workclass|education|marital_status|occupation|relationship)$'), '?'),
           nullif(COLUMNS('^(race|sex|native_country|income)$'), '?'),
           recorded_at
    FROM census_records
)
