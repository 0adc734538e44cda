-- uses: upsert_current_scores, latest_labels
SELECT model_id, count(*) AS n,
       count(*) FILTER (prediction = 1 AND new_label = 1) AS tp,
       count(*) FILTER (prediction = 1 AND new_label = 0) AS fp,
       count(*) FILTER (prediction = 0 AND new_label = 0) AS tn,
       count(*) FILTER (prediction = 0 AND new_label = 1) AS fn,
       avg((prediction = new_label)::INT) AS accuracy
FROM upsert_current_scores JOIN latest_labels USING (row_id)
GROUP BY model_id
