select pickup_date, count(*) as trip_count, sum(amount)::decimal(20, 2) as revenue,
    count(*) filter (amounts > 1) as corrected_trips
from (
    select trip, tpep_pickup_datetime::date as pickup_date,
        first(total_amount order by load_no desc, total_amount desc) as amount,
        count(distinct total_amount) as amounts
    from all_loads
    where load_no > 0 and is_keyed and total_amount is not null
    group by all)
group by pickup_date
