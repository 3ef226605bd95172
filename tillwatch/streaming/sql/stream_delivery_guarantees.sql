-- uses: stream_classified
SELECT scenario, sink_rows, events AS distinct_events, sink_rows - events AS excess_rows
FROM (
    SELECT count(*) AS copies, count(DISTINCT event_id) AS events
    FROM stream_classified
    WHERE quality_reason IS NULL AND event_type = 'purchase'
), LATERAL (
    VALUES ('naive_append', copies), ('deduplicated', events), ('restart', events),
           ('lost_progress_append', 2 * events), ('merge_first', events),
           ('merge_lost_progress', events)
) AS outcomes (scenario, sink_rows)
