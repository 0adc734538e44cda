-- uses: clean_census
-- Cleaned records with their two sensitive flags.
SELECT *, (age > median(age) OVER ())::INT AS age_binary, (sex = 'Male')::INT AS sex_male
FROM clean_census
