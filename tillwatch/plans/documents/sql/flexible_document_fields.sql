-- uses: exported_documents
WITH RECURSIVE profiles AS (
    SELECT * FROM exported_documents WHERE doc_kind = 'profile' AND json_type(document) = 'OBJECT'
), fields (line_id, path, value, type) AS (
    SELECT line_id, child.key, child.value, child.type FROM profiles, json_each(document) AS child
    UNION ALL
    SELECT line_id, parent.path || '.' || child.key, child.value, child.type
    FROM (SELECT * FROM fields WHERE type = 'OBJECT') AS parent, json_each(parent.value) AS child
)
SELECT path, CASE WHEN count(DISTINCT kind) = 1 THEN min(kind) ELSE 'string' END AS value_type,
       count(DISTINCT line_id) AS present_docs,
       count(DISTINCT line_id) FILTER (kind IS NULL) AS null_docs,
       (SELECT count(*) FROM profiles) - count(DISTINCT line_id) AS absent_docs
FROM (
    SELECT *, CASE WHEN type IN ('OBJECT', 'ARRAY', 'BOOLEAN') THEN lower(type)
                   WHEN type = 'VARCHAR' THEN 'string'
                   WHEN type <> 'NULL' THEN 'number' END AS kind
    FROM fields
)
GROUP BY path
