WITH merged AS (SELECT * EXCLUDE (merge_action) FROM (${merge_zone_lookup})),
before AS (
    SELECT trip_id, COLUMNS('_location_id'), COLUMNS('borough|zone') FROM (${fct_yellow_trips})
)
SELECT trip_id, pickup_location_id, dropoff_location_id,
       COLUMNS(p.* EXCLUDE (location_id)) AS 'pickup_\0',
       COLUMNS(d.* EXCLUDE (location_id)) AS 'dropoff_\0'
FROM before
LEFT JOIN merged p ON p.location_id = pickup_location_id
LEFT JOIN merged d ON d.location_id = dropoff_location_id
EXCEPT ALL
FROM before
