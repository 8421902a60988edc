select at_minute, count(*) as active_trips, sum(passenger_count)::bigint as active_passengers
from (
    select pickup, passenger_count,
        unnest(range(date_trunc('minute', pickup), dropoff, interval 1 minute)) as at_minute
    from valid_trips where seconds < 180 * 60)
where at_minute >= pickup
group by all
