-- The zone of every point at which a valid trip starts or ends, by casting a ray east.
with edges as (
    select zone_id, borough, ring[i].longitude as ax, ring[i].latitude as ay,
        ring[i + 1].longitude as bx, ring[i + 1].latitude as by_
    from (select *, unnest(range(1, len(ring))) as i from zone_shapes)),
points as (
    select pickup_longitude as x, pickup_latitude as y from valid_trips
    union select dropoff_longitude, dropoff_latitude from valid_trips)
select x, y, min(zone_id) as zone_id, arg_min(borough, zone_id) as borough
from (
    select x, y, zone_id, borough
    from (
        select *, (bx - ax)::decimal(19, 7) * (y - ay) - (x - ax)::decimal(19, 7) * (by_ - ay)
            as side
        from points join edges on y between least(ay, by_) and greatest(ay, by_))
    group by all
    having bool_or(side = 0 and x between least(ax, bx) and greatest(ax, bx))
        or count(*) filter ((ay > y) <> (by_ > y) and (side > 0) = (by_ > ay)) % 2 = 1)
group by x, y
