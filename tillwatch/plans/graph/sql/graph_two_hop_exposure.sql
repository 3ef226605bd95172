-- uses: devices_shared_with_flagged
SELECT id, flagged, count(*) AS shared_devices, avg(flagged::INTEGER) OVER () AS exposed_rate,
       (SELECT avg(flagged::INTEGER) FROM device_graph WHERE label = 'Customer') AS base_rate
FROM devices_shared_with_flagged
JOIN device_graph ON id = src
GROUP BY id, flagged
