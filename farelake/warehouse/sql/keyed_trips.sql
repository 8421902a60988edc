select
    strftime(tpep_pickup_datetime, '%Y%m%d')::int as pickup_date_id,
    (epoch(tpep_pickup_datetime::time)::int // 60) as pickup_time_id,
    strftime(tpep_dropoff_datetime, '%Y%m%d')::int as dropoff_date_id,
    (epoch(tpep_dropoff_datetime::time)::int // 60) as dropoff_time_id,
    (date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) / 60)::decimal(18, 6)
        as trip_duration_min,
    vendor_id, payment_type as payment_type_id, rate_code_id,
    columns('datetime$'), columns('itude$'), passenger_count, trip_distance,
    fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount
from staged_trips
