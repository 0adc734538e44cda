-- uses: parsed_replies
SELECT response_id, request_id, outcome, explanation FROM parsed_replies WHERE log_no = 1
