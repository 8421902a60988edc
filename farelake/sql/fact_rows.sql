select load_no,
    strftime(pickup, '%Y%m%d')::int as pickup_date_id,
    (hour(pickup) * 60 + minute(pickup))::int as pickup_time_id,
    strftime(dropoff, '%Y%m%d')::int as dropoff_date_id,
    (hour(dropoff) * 60 + minute(dropoff))::int as dropoff_time_id,
    vendor_id, payment_type as payment_type_id, rate_code_id,
    columns('itude$'), passenger_count, trip_distance,
    (seconds / 60)::decimal(18, 6) as trip_duration_min,
    fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount
from valid_loads
