select *, trip_count / sum(trip_count) over (partition by payment_type) as share,
    sum(trip_count) over (partition by payment_type order by rate_from)
        / sum(trip_count) over (partition by payment_type) as cumulative_share
from (
    select payment_type,
        least((tip_amount * 2000)::bigint // (fare_amount * 100)::bigint * 5, 50)::int as rate_from,
        count(*) as trip_count
    from valid_trips where tip_amount >= 0 group by all)
