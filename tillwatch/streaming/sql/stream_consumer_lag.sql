SELECT arrival, published, topic_messages, topic_messages AS fraud_read,
       coalesce(max(topic_messages) FILTER (turn IN (3, turns)) OVER (ORDER BY arrival), 0)
           AS reports_read,
       topic_messages - reports_read AS reports_lag
FROM (
    SELECT arrival, count(*) AS published,
           sum(count(*)) OVER (ORDER BY arrival)::BIGINT AS topic_messages,
           row_number() OVER (ORDER BY arrival) AS turn, count(*) OVER () AS turns
    FROM payment_lines
    GROUP BY arrival
)
