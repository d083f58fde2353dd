unnest(range(DATE '2026-01-01', DATE '2026-06-01', INTERVAL 1 DAY))::DATE
