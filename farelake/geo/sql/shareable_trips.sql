with numbered as materialized (select *, row_number() over () as row_no from valid_trips)
select pickup_date, count(*) as trip_count, count(*) filter (is_shareable) as shareable_trips,
    coalesce(sum(trip_distance) filter (is_shareable), 0)::decimal(20, 2) as shareable_miles
from (
    select *, row_no in (
        select a.row_no
        from numbered as a join numbered as b using (pickup_x, pickup_y, dropoff_x, dropoff_y)
        where a.row_no <> b.row_no and a.passenger_count::bigint + b.passenger_count <= 4
            and abs(date_diff('second', a.pickup, b.pickup)) <= 300) as is_shareable
    from numbered)
group by pickup_date
