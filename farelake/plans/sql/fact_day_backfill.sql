select strftime(pickup_date, '%Y%m%d')::int as pickup_date_id,
    (select count(*) from valid_trips where valid_trips.pickup_date = kept.pickup_date)
        as rows_before,
    count(*) as rows_after, coalesce(sum(total_amount), 0)::decimal(20, 2) as revenue_after
from (
    select pickup_date, total_amount, record from valid_trips
    where pickup_date not between '2016-02-22' and '2016-03-03'
    union all
    select distinct pickup_date, total_amount, record from valid_loads
    where pickup_date between '2016-02-22' and '2016-03-03') as kept
group by pickup_date
