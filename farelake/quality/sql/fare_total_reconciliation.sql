select pickup_date, payment_type, count(*) as trip_count, count(*) - count(gap) as incomplete_trips,
    count(nullif(gap, 0)) as mismatched_trips, coalesce(sum(gap), 0)::decimal(20, 2) as net_gap,
    coalesce(max(abs(gap)), 0)::decimal(20, 2) as largest_gap
from (
    select *, total_amount - fare_amount - extra - mta_tax - tip_amount - tolls_amount
        - improvement_surcharge as gap
    from valid_trips)
group by all
