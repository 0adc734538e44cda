-- uses: latest_labels, present_records
SELECT row_id, record.label AS old_label, coalesce(new_label, record.label) AS label, update_id,
       CASE WHEN recorded_at IS NULL THEN 'inserted'
            WHEN update_id IS NULL THEN 'kept'
            WHEN new_label = record.label THEN 'confirmed'
            ELSE 'changed' END AS action
FROM present_records AS record FULL JOIN latest_labels USING (row_id)
