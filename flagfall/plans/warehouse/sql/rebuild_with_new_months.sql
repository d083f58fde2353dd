WITH first_run AS (${build_warehouse}),
second_run AS (
    WITH raw_trips AS (FROM yellow_trips_prior UNION ALL BY NAME FROM yellow_trips),
    ${run_report}
)
SELECT second_run.*,
       if(item = 'build' AND relation IN ('fct_yellow_trips', 'dim_taxi_zones'),
          coalesce(second_run.row_count, first_run.row_count), NULL) AS stored_rows
FROM second_run JOIN first_run USING (relation, item, column_name)
