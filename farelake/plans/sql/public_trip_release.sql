with located as (
    select date_trunc('hour', pickup) as hour_start, pickup_date::timestamp as midnight,
        a.zone_id as zone_a, b.zone_id as zone_b, a.borough as borough_a, b.borough as borough_b,
        total_amount
    from valid_trips
    left join point_zones as a on (a.x, a.y) = (pickup_longitude, pickup_latitude)
    left join point_zones as b on (b.x, b.y) = (dropoff_longitude, dropoff_latitude)),
by_hour as (
    select *, count(*) over (partition by hour_start, zone_a, zone_b) >= 5 as at_1 from located),
by_day as (
    select *, at_1 or count(*) over (partition by at_1, midnight, zone_a, zone_b) >= 5 as by_2
    from by_hour),
levelled as (
    select *, case when at_1 then 1 when by_2 then 2
        when count(*) over (partition by by_2, midnight, borough_a, borough_b) >= 5 then 3
        else 4 end as level_no
    from by_day)
select level_no, [hour_start, midnight, midnight][level_no] as period_start,
    if(level_no < 4, borough_a, null) as pickup_borough,
    if(level_no < 4, borough_b, null) as dropoff_borough,
    if(level_no < 3, zone_a, null) as pickup_zone_id,
    if(level_no < 3, zone_b, null) as dropoff_zone_id,
    count(*) as trip_count, coalesce(sum(total_amount), 0)::decimal(20, 2) as revenue
from levelled
group by all
