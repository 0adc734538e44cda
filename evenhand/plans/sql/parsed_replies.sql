SELECT DISTINCT log_no, response_id, request_id,
       CASE WHEN http_status IS NULL THEN 'no_reply'
            WHEN http_status >= 400 THEN 'bad_status'
            WHEN parsed IS NULL THEN 'bad_json'
            WHEN json_type(parsed, '$.choices[0].text') = 'VARCHAR' THEN 'ok'
            ELSE 'no_text' END AS outcome,
       if(outcome = 'ok',
          regexp_replace(parsed ->> '$.choices[0].text',
                         '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g'),
          NULL) AS explanation
FROM (SELECT *, if(json_valid(body), body, NULL) AS parsed
      FROM (SELECT 1 AS log_no, * FROM completion_log
            UNION ALL SELECT 2, * FROM second_completion_log))
