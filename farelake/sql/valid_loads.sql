-- The valid records of all loads, with the clock and grid values that statements group by.
select *,
    tpep_pickup_datetime as pickup,
    tpep_dropoff_datetime as dropoff,
    pickup::date as pickup_date,
    hour(pickup)::smallint as hour_of_day,
    isodow(pickup)::smallint as day_of_week,
    hour(pickup) in (7, 8, 9, 16, 17, 18, 19) as is_rush_hour,
    date_diff('second', pickup, dropoff) as seconds,
    floor(pickup_longitude * 100)::int as pickup_x,
    floor(pickup_latitude * 100)::int as pickup_y,
    floor(dropoff_longitude * 100)::int as dropoff_x,
    floor(dropoff_latitude * 100)::int as dropoff_y
from all_loads
where failed_rules = ''
