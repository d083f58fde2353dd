WITH RECURSIVE ${current_models},
links AS (
    SELECT pickup_location_id AS source, dropoff_location_id AS target,
           median(trip_duration_minutes) AS minutes
    FROM fact
    WHERE pickup_is_known_zone AND dropoff_is_known_zone AND source <> target
    GROUP BY ALL
    HAVING count(*) >= 5
),
paths (source, target, minutes) USING KEY (source, target) AS (
    FROM links
    UNION ALL
    SELECT p.source, l.target, min(p.minutes + l.minutes)
    FROM paths p
    JOIN links l ON l.source = p.target AND l.target <> p.source
    LEFT JOIN recurring.paths known ON known.source = p.source AND known.target = l.target
    WHERE p.minutes + l.minutes < coalesce(known.minutes, 'Infinity'::DOUBLE)
    GROUP BY ALL
)
SELECT source AS from_location_id, target AS to_location_id, paths.minutes AS shortest_minutes,
       links.minutes AS direct_minutes
FROM paths LEFT JOIN links USING (source, target)
