"""DuckDB reference queries for the corpus jobs whose output can be expressed in SQL."""

_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATES = rf"""
WITH RECURSIVE
texts AS (SELECT doc_id, regexp_extract_all({_LOWER}, '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(2, len(words) - 1))]) AS shingle
    FROM texts WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
common AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
    FROM shingles x JOIN shingles y ON x.shingle = y.shingle AND x.doc_id <> y.doc_id GROUP BY ALL),
links AS (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 85 * (x.n_shingles + y.n_shingles - shared)),
reach AS (
    SELECT doc_id, doc_id AS reached FROM texts
    UNION SELECT doc_id, b FROM reach JOIN links ON a = reached)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""

# Covers the exact-match columns of ``license_notices``.
BASE_PHRASE_POSITIONS = rf"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all({_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents),
placed AS (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM texts),
places AS (
    SELECT row_no, place, word || ' ' || lead(word) OVER onward AS two,
           two || ' ' || lead(word, 2) OVER onward AS three,
           CASE WHEN two = 'cc by' THEN 'cc-by' WHEN three = 'general public license' THEN 'gpl'
                WHEN three = 'all rights reserved' THEN 'reserved' END AS label
    FROM placed WINDOW onward AS (PARTITION BY row_no ORDER BY place) QUALIFY label IS NOT NULL)
SELECT doc_id, n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM (SELECT row_no, doc_id, len(words) AS n_words FROM texts) LEFT JOIN places USING (row_no)
GROUP BY row_no, doc_id, n_words
"""

_ASSIGN_CLUSTERS_CTE = """
nearest_{0} AS MATERIALIZED (
    SELECT vec_id, cluster, sum((x - y) * (x - y))::BIGINT AS distance
    FROM cells JOIN centroids_{0} USING (place) GROUP BY vec_id, cluster
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1)"""

# Integer division truncates towards zero, so subtract one to floor a negative sum that has a remainder.
_UPDATE_CENTROIDS_CTE = """
means_{0} AS (
    SELECT cluster, place, sum(x) // count(*) - (sum(x) % count(*) < 0)::INT AS mean
    FROM cells JOIN nearest_{0} USING (vec_id) GROUP BY cluster, place),
centroids_{1} AS MATERIALIZED (
    SELECT cluster, place, coalesce(mean, y)::BIGINT AS y
    FROM centroids_{0} LEFT JOIN means_{0} USING (cluster, place))"""

EMBEDDING_CLUSTERS = f"""
WITH kept AS (
    SELECT vec_id, embedding, row_number() OVER (ORDER BY sha256('2:' || vec_id)) - 1 AS drawn
    FROM embeddings WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64),
cells AS MATERIALIZED (
    SELECT vec_id, drawn, unnest(range(64)) AS place, floor(256 * unnest(embedding)::DOUBLE)::BIGINT AS x FROM kept),
centroids_0 AS (SELECT drawn::INT AS cluster, place, x AS y FROM cells WHERE drawn < 40),
{",".join(f"{_ASSIGN_CLUSTERS_CTE},{_UPDATE_CENTROIDS_CTE}".format(iteration, iteration + 1) for iteration in range(5))},
{_ASSIGN_CLUSTERS_CTE.format(5)},
hashes AS (
    SELECT cluster, sha256(string_agg(y::VARCHAR, ',' ORDER BY place)) AS centroid_sha256 FROM centroids_5 GROUP BY ALL)
SELECT vec_id, cluster, distance, (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia, centroid_sha256
FROM nearest_5 JOIN hashes USING (cluster)
"""
