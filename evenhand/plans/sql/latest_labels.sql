-- The winning label update of each record.
SELECT row_id, update_id, contains(income, '>50K')::INT AS new_label
FROM label_updates
WHERE income != '?'
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY confirmed_at DESC, update_id DESC) = 1
