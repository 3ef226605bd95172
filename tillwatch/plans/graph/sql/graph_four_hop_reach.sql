-- uses: devices_shared_with_flagged
WITH second_devices AS (
    SELECT DISTINCT b.src, b.dst
    FROM devices_shared_with_flagged a
    JOIN device_edges b ON b.src = a.src AND b.dst <> a.dst
)
SELECT id, flagged, id IN (SELECT src FROM devices_shared_with_flagged) AS also_two_hop
FROM device_graph
WHERE id IN (
    SELECT c.src FROM device_edges c SEMI JOIN second_devices m ON m.dst = c.dst AND m.src <> c.src
)
