"""Reference SQL for four corpus queries, used to document and validate their results.

The queries run on DuckDB over views named after the input tables, whose keys must be unique. They
use brute-force comparisons, so they are only suitable for small tables.
"""

REPEATED_PASSAGES = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead AS width
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
), judged AS (
    SELECT *,
        width = 20 AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS seen
    FROM windows
), covered AS (
    SELECT *, bool_or(seen) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

ARCHIVE_ROUND_TRIP = r"""
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
), hashed AS (
    SELECT *, unhex(sha1(payload))::BIT::VARCHAR AS bits,
        min(page_id) OVER (PARTITION BY payload) AS first_id
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string(
        [
            substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567', ('0b' || substr(bits, i, 5))::INT + 1, 1)
            FOR i IN range(1, 160, 5)
        ],
        ''
    ) AS payload_digest,
    if(page_id = first_id, 'response', 'revisit') AS record_type,
    nullif(first_id, page_id) AS refers_to
FROM hashed
"""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT doc_id, item_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), windows AS (
    SELECT item_id,
        unnest([words[i : i + 9] FOR i IN generate_series(1, greatest(len(words) - 9, 1))]) AS run
    FROM texts
    WHERE item_id IS NOT NULL AND len(words) > 0
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
    WHERE doc_id IS NOT NULL
), starts AS (
    SELECT *, list(word) OVER ahead AS next_words
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + len(run))) AS hit
    FROM starts JOIN windows ON word = run[1]
    WHERE next_words[1 : len(run)] = run
), found AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits
    GROUP BY doc_id
)
SELECT doc_id, coalesce(len(words), 0) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    items IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (doc_id)
WHERE doc_id IS NOT NULL
"""

NEAR_DUPLICATE_EMBEDDINGS = r"""
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
        AND list_bool_or([x != 0 FOR x IN embedding])
), links AS (
    SELECT a.vec_id, b.vec_id AS other
    FROM usable a JOIN usable b ON len(a.vector) = len(b.vector) AND a.vec_id != b.vec_id
    WHERE if(len(a.vector) = len(b.vector), list_cosine_similarity(a.vector, b.vector), 0) >= 0.9
), reached AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION
    SELECT reached.vec_id, links.other FROM reached JOIN links ON reached.other = links.vec_id
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(other) AS component_id, vec_id = min(other) AS kept
FROM reached
GROUP BY vec_id
"""
