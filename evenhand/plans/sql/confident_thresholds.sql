-- uses: audit_table
-- The 75th percentile of confidence among each model's errors.
SELECT model_id,
       if(min(confidence) = max(confidence), min(confidence), quantile_cont(confidence, 0.75))
           AS threshold
FROM audit_table
WHERE wrong
GROUP BY model_id
