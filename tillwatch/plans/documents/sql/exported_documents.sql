SELECT line_id, doc_kind, CASE WHEN json_valid(raw_json) THEN raw_json::JSON END AS document
FROM document_lines
