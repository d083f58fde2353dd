FROM trip_redeliveries
QUALIFY row_number() OVER (
    PARTITION BY ${trip_id_text} ORDER BY received_at DESC, delivery_id DESC) = 1
