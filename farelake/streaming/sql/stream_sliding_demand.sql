select time_bucket(interval 15 minute, pickup) - to_minutes(back) as window_start,
    pickup_x as cell_x, pickup_y as cell_y, count(*) as trip_count,
    sum(passenger_count)::bigint as passengers
from (select *, unnest([0, 15, 30, 45]) as back from valid_loads where load_no > 0)
group by all
