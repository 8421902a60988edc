select *, (revenue - lag(revenue, 1, 0) over (partition by pickup_date order by load_no))
    ::decimal(20, 2) as revenue_change
from (
    select pickup_date, load_no, count(*) as trip_count,
        coalesce(sum(total_amount), 0)::decimal(20, 2) as revenue
    from (select distinct tpep_pickup_datetime::date as pickup_date, from_load as load_no
        from trip_versions)
    join trip_versions on tpep_pickup_datetime::date = pickup_date
        and from_load <= load_no and (to_load is null or to_load > load_no)
    group by all)
