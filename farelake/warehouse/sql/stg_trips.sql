select * rename (payment_type as payment_type_id) from staged_trips
