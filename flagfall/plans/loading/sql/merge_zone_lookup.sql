WITH stored AS (${dim_taxi_zones}),
edition AS (
    WITH taxi_zones AS (
        FROM (${load_zone_csv})
        WHERE is_valid
        QUALIFY line_no = max(line_no) OVER (PARTITION BY locationid)
    )
    FROM (${dim_taxi_zones})
)
SELECT edition.*,
       CASE
           WHEN stored.location_id IS NULL THEN 'inserted'
           WHEN stored IS DISTINCT FROM edition THEN 'updated'
           ELSE 'unchanged'
       END AS merge_action
FROM edition LEFT JOIN stored ON stored.location_id = edition.location_id
UNION ALL
SELECT *, 'retained' FROM stored ANTI JOIN edition USING (location_id)
