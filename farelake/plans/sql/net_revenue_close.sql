with records as (
    select *, row_number() over (partition by record) > 1 as is_copy,
        count(*) over (
            partition by vendor_id, pickup_longitude, pickup_latitude, dropoff_longitude,
                dropoff_latitude, fare_amount
            order by pickup
            range between interval 60 second preceding and interval 1 second preceding
        ) > 0 as is_resent
    from valid_trips),
reversals as (
    select trip, -total_amount as total_amount, count(*) as reversals
    from all_loads
    where load_no = 0 and is_keyed and total_amount < 0
    group by trip, all_loads.total_amount),
judged as (
    select pickup_date, vendor_id, coalesce(total_amount, 0) as amount,
        case when is_copy then 'copy' when is_resent then 'resent'
            when row_number() over (partition by trip, total_amount, is_copy, is_resent)
                <= reversals then 'reversed'
            else 'net' end as reason
    from records left join reversals using (trip, total_amount))
select pickup_date, vendor_id,
    count(*) as gross_trips, sum(amount)::decimal(20, 2) as gross_revenue,
    count(*) filter (reason = 'copy') as copy_trips,
    sum(if(reason = 'copy', amount, 0))::decimal(20, 2) as copy_revenue,
    count(*) filter (reason = 'resent') as resent_trips,
    sum(if(reason = 'resent', amount, 0))::decimal(20, 2) as resent_revenue,
    count(*) filter (reason = 'reversed') as reversed_trips,
    sum(if(reason = 'reversed', amount, 0))::decimal(20, 2) as reversed_revenue,
    count(*) filter (reason = 'net') as net_trips,
    sum(if(reason = 'net', amount, 0))::decimal(20, 2) as net_revenue
from judged
group by all
