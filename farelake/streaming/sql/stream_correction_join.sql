select distinct vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, pickup_longitude,
    pickup_latitude, load_no, staged_trips.total_amount as original_total,
    trip_loads.total_amount as corrected_total,
    (corrected_total - original_total)::decimal(12, 2) as difference
from staged_trips join trip_loads
    using (vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime,
        pickup_longitude, pickup_latitude)
where corrected_total <> original_total
