select hour_of_day,
    (row_number() over (partition by hour_of_day order by trip_count desc, revenue desc,
        pickup_x, pickup_y, dropoff_x, dropoff_y))::int as route_rank,
    * exclude (hour_of_day)
from (
    select hour_of_day, pickup_x, pickup_y, dropoff_x, dropoff_y, count(*) as trip_count,
        coalesce(sum(total_amount), 0)::decimal(20, 2) as revenue
    from valid_trips group by all)
qualify route_rank <= 10
