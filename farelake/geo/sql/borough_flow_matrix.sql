select *, trip_count / sum(trip_count) over (partition by pickup_borough) as origin_share
from (
    select coalesce(a.borough, '(none)') as pickup_borough,
        coalesce(b.borough, '(none)') as dropoff_borough, count(*) as trip_count,
        coalesce(sum(total_amount), 0)::decimal(20, 2) as revenue
    from valid_trips
    left join point_zones as a on a.x = pickup_longitude and a.y = pickup_latitude
    left join point_zones as b on b.x = dropoff_longitude and b.y = dropoff_latitude
    group by all)
