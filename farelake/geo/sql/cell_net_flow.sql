select *, dropoffs - pickups as net_flow,
    (sum(dropoffs - pickups) over (partition by cell_x, cell_y order by hour_of_day))::bigint
        as running_net
from (
    select cell_x, cell_y, hour_of_day, count(*) filter (is_pickup) as pickups,
        count(*) filter (not is_pickup) as dropoffs
    from (
        select pickup_x as cell_x, pickup_y as cell_y, hour_of_day, true as is_pickup
        from valid_trips
        union all select dropoff_x, dropoff_y, hour(dropoff)::smallint, false from valid_trips)
    group by all)
