select
    row_number() over (order by pickup, dropoff, vendor_id nulls last,
        pickup_longitude, pickup_latitude, total_amount nulls last) as trip_id,
    concat(strftime(pickup, '%Y%m%d')::int, '|', hour(pickup) * 60 + minute(pickup), '|', vendor_id,
        '|', pickup_longitude, '|', pickup_latitude, '|', total_amount) as trip_key,
    tpep_pickup_datetime, tpep_dropoff_datetime, vendor_id, pickup_longitude, pickup_latitude,
    total_amount
from valid_trips
