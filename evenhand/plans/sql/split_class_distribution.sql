-- uses: present_records
WITH classes AS (
    SELECT label, count(row_id) AS size,
           ceil(size / 5) AS n_test, ceil((size - n_test) / 4) AS n_val
    FROM (VALUES (0), (1)) AS labels(label) LEFT JOIN present_records USING (label)
    GROUP BY label
), cells AS (
    SELECT unnest(['train', 'val', 'test']) AS split, label,
           unnest([size - n_val - n_test, n_val, n_test])::BIGINT AS n
    FROM classes
)
SELECT *, (sum(n) OVER (PARTITION BY split))::BIGINT AS split_n,
       split_n / nullif(sum(n) OVER (), 0) AS split_share, n / nullif(split_n, 0) AS class_share
FROM cells
