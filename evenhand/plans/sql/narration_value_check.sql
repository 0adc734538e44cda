-- uses: parsed_replies, tree_shap
WITH narrated AS (
    SELECT response_id, request_id,
           [line FOR line IN string_split(explanation, chr(10))
            IF regexp_full_match(line, '- [^:]+: -?[0-9]+(\.[0-9]+)? contribution')] AS lines
    FROM parsed_replies
    WHERE request_id IN (SELECT request_id FROM tree_shap)
), claims AS (
    SELECT response_id, generate_subscripts(lines, 1)::INT AS claim_no, request_id,
           split_part(unnest(lines)[3:], ':', 1) AS feature,
           split_part(unnest(lines), ' ', -2) AS figure
    FROM narrated
)
SELECT claims.* EXCLUDE (figure), figure::DOUBLE AS claimed, contribution AS actual,
       CASE WHEN actual IS NULL THEN 'unknown_feature'
            WHEN abs(claimed - actual) <= 0.5 / 10 ** length(split_part(figure, '.', 2)) + 1e-12
                THEN 'faithful'
            WHEN sign(claimed) * sign(round(actual, 12)) = -1 THEN 'wrong_sign'
            ELSE 'wrong_size' END AS verdict
FROM claims LEFT JOIN tree_shap USING (request_id, feature)
