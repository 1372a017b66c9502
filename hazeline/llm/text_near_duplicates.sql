WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(greatest(len(words) - 4, 1)), lambda n:
        concat_ws(' ', words[n + 1], words[n + 2], words[n + 3], words[n + 4], words[n + 5]))) AS shingle
    FROM split WHERE len(words) > 0
), sizes AS MATERIALIZED (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
links AS MATERIALIZED (
    SELECT a, b FROM (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
        FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
    JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b WHERE 100 * shared >= 75 * (x.size + y.size - shared)
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id, size
