select column_name, vendor_id, columns('datetime$'), columns('itude$'), passenger_count,
    trip_distance, fare_amount
from (
    select *, unnest([
        if(trip_distance <= 0 or trip_distance >= 100, 'trip_distance', null),
        if(fare_amount <= 0, 'fare_amount', null),
        if(passenger_count <= 0, 'passenger_count', null),
        if(least(pickup_longitude, dropoff_longitude) < -74.3
            or greatest(pickup_longitude, dropoff_longitude) > -73.7
            or least(pickup_latitude, dropoff_latitude) < 40.5
            or greatest(pickup_latitude, dropoff_latitude) > 40.9, 'coordinates', null),
        if(tpep_dropoff_datetime <= tpep_pickup_datetime, 'trip_duration_min', null)
    ]) as column_name
    from staged_trips)
where column_name is not null
