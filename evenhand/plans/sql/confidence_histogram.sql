-- uses: confident_thresholds
WITH ranged AS (
    SELECT model_id, if(wrong, 'wrong', 'correct') AS cohort, confidence,
           if(min(confidence) OVER own = max(confidence) OVER own, 0.5, 0) AS widening,
           min(confidence) OVER own - widening AS lo, max(confidence) OVER own + widening AS hi
    FROM audit_table
    WINDOW own AS (PARTITION BY model_id, wrong)
)
SELECT model_id, cohort, bin_no, lo + (bin_no - 1) * (hi - lo) / 20 AS lower_edge,
       lo + bin_no * (hi - lo) / 20 AS upper_edge,
       count(*) FILTER (bin_no = least(1 + floor((20 * (confidence - lo)) / (hi - lo)), 20)) AS n,
       threshold
FROM (SELECT *, unnest(range(1, 21))::INT AS bin_no FROM ranged)
LEFT JOIN confident_thresholds USING (model_id)
GROUP BY ALL
