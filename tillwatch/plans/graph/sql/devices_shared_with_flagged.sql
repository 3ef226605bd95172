-- uses: device_graph
SELECT own.src, own.dst
FROM device_edges own
WHERE EXISTS (
    FROM device_edges other JOIN device_graph ON id = other.src
    WHERE flagged AND other.dst = own.dst AND other.src <> own.src
)
