select unnest(journey), min(pickup) as first_pickup, max(pickup) as last_pickup,
    count(*) as row_count
from (
    select *, count(*) filter (starts) over (partition by journey order by pickup) as cluster
    from (
        select pickup,
            struct_pack(vendor_id, pickup_longitude, pickup_latitude, dropoff_longitude,
                dropoff_latitude, fare_amount) as journey,
            pickup > lag(pickup) over (partition by journey order by pickup) + interval 60 second
                as starts
        from valid_trips))
group by journey, cluster
having min(pickup) < max(pickup)
