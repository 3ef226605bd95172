-- uses: exported_documents
SELECT line_id,
       CASE WHEN json_type(document, '$._id') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(document ->> '$._id' AS BIGINT) END AS doc_id,
       json_exists(document, '$.profile.email') AS has_email_field,
       document ->> '$.profile.email' AS email
FROM exported_documents
WHERE doc_kind = 'profile' AND json_type(document) = 'OBJECT'
