-- uses: reached_leaves
WITH staged AS (
    SELECT model_id, tree_no + 1 AS round_no, label,
           sum(leaf_value::DECIMAL(18, 13)) OVER (PARTITION BY model_id, row_id ORDER BY tree_no)
               AS score
    FROM reached_leaves JOIN present_records USING (row_id)
    WHERE label IS NOT NULL
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_id, round_no ORDER BY score)
              + (count(*) OVER (PARTITION BY model_id, round_no, score) - 1) / 2 AS mid_rank
    FROM staged
), curve AS (
    SELECT model_id, round_no,
           (avg(mid_rank) FILTER (label = 1) - (sum(label) + 1) / 2)
               / nullif(sum(1 - label), 0) AS auc
    FROM ranked
    GROUP BY model_id, round_no
), walked AS (
    SELECT *, arg_max(round_no, (auc, -round_no)) FILTER (auc IS NOT NULL)
                  OVER (PARTITION BY model_id ORDER BY round_no) AS best
    FROM curve
), ends AS (
    SELECT model_id,
           coalesce(min(round_no) FILTER (round_no = best + 50), max(round_no)) AS last_round,
           coalesce(min(best) FILTER (round_no = best + 50), max(best)) AS best_round
    FROM walked
    GROUP BY model_id
)
SELECT model_id, round_no, auc, round_no <= last_round AS reached,
       round_no IS NOT DISTINCT FROM best_round AS is_best
FROM walked JOIN ends USING (model_id)
