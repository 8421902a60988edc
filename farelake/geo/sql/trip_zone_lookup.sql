select tpep_pickup_datetime, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude,
    a.zone_id as pickup_zone_id, a.borough as pickup_borough,
    b.zone_id as dropoff_zone_id, b.borough as dropoff_borough
from valid_trips
left join point_zones as a on a.x = pickup_longitude and a.y = pickup_latitude
left join point_zones as b on b.x = dropoff_longitude and b.y = dropoff_latitude
