WITH reports AS (
    SELECT DISTINCT row_id, make_timestamp(epoch_us(reported_at))::DATE AS report_day,
                    age_band AS sent_band, sex AS sent_sex
    FROM private_reports
    WHERE age_band IN ('Young', 'Aged') AND sex IN ('Male', 'Female')
)
SELECT report_day, age_band, sex,
       count(*) FILTER (sent_band = age_band AND sent_sex = sex) AS n_reported,
       sum(if(sent_band = age_band, 9, -1) * if(sent_sex = sex, 9, -1)) / 64 AS n_estimated
FROM (
    SELECT *, unnest(['Young', 'Young', 'Aged', 'Aged']) AS age_band,
           unnest(['Male', 'Female', 'Male', 'Female']) AS sex
    FROM reports
)
GROUP BY ALL
