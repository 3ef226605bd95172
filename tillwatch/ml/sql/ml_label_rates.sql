-- uses: ml_features
SELECT dimension, bucket, count(*) AS row_count, sum(chargeback)::BIGINT AS chargebacks,
       avg(chargeback) AS chargeback_rate
FROM (
    SELECT chargeback, unnest(['amount', 'payment_channel', 'is_night']) AS dimension,
           unnest([(floor(amount / 250)::BIGINT * 250)::VARCHAR, payment_channel,
                   is_night::VARCHAR]) AS bucket
    FROM ml_features
    WHERE split = 'train'
)
GROUP BY dimension, bucket
