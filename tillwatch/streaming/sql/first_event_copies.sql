-- uses: stream_classified
SELECT * FROM stream_classified
WHERE quality_reason IS NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival, line_id) = 1
