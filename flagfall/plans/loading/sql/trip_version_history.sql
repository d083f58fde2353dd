WITH deliveries AS (
    SELECT DISTINCT ${trip_id_text} AS trip_id, delivery_id, received_at,
           [UNPACK(COLUMNS(* EXCLUDE (delivery_id, received_at, file_month))::VARCHAR)] AS record
    FROM trip_redeliveries
),
openings AS (
    SELECT *, lag(record) OVER (PARTITION BY trip_id ORDER BY received_at, delivery_id) AS previous
    FROM deliveries
    QUALIFY record IS DISTINCT FROM previous
)
SELECT trip_id, (row_number() OVER versions)::INT AS version_no, delivery_id,
       received_at AS valid_from, lead(received_at) OVER versions AS valid_to,
       array_to_string(list_filter(
           ${raw_column_names},
           lambda name, i: previous IS NOT NULL AND record[i] IS DISTINCT FROM previous[i]
       ), ',') AS changed_columns
FROM openings
WINDOW versions AS (PARTITION BY trip_id ORDER BY received_at, delivery_id)
