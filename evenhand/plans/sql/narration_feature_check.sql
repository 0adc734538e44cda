-- uses: parse_completions
WITH claimed AS (
    SELECT response_id, request_id, model_id, known,
           [split_part(line[3:], ':', 1) FOR line IN string_split(explanation, chr(10))
            IF regexp_full_match(line, '- [^:]+: -?[0-9]+(\.[0-9]+)? contribution')] AS claims
    FROM parse_completions
    JOIN explain_requests USING (request_id)
    JOIN (SELECT model_id, list(feature) AS known FROM model_features GROUP BY model_id)
        USING (model_id)
    WHERE outcome = 'ok'
), checked AS (
    SELECT *, [name FOR name IN claims IF NOT list_contains(known, name)] AS invented FROM claimed
)
SELECT response_id, request_id, model_id, len(claims)::INT AS n_claims,
       len(invented)::INT AS n_unknown, list_sort(list_distinct(invented)) AS unknown_features,
       n_unknown > 0 OR n_claims > 5 AS suspect
FROM checked
