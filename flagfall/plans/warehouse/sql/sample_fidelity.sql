SELECT file_month, trait,
       count(*) FILTER (hit) AS source_hits,
       count(*) FILTER (hit AND is_sampled) AS sample_hits,
       100 * source_hits / count(*) AS source_pct,
       100 * sample_hits / count(*) FILTER (is_sampled) AS sample_pct,
       source_hits > 0 AND sample_hits = 0 AS is_lost
FROM (${dirty_traits})
GROUP BY file_month, trait
