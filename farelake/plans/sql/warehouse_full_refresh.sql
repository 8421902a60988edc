select 'staging' as table_name, count(*) as row_count,
    coalesce(sum(total_amount), 0)::decimal(20, 2) as sum_total_amount
from all_loads
union all
select 'fact_trips', count(*), coalesce(sum(total_amount), 0)::decimal(20, 2) from valid_loads
union all
select 'dim_date', coalesce(max(day) - min(day) + 1, 0), null
from (select unnest([tpep_pickup_datetime, tpep_dropoff_datetime])::date as day from all_loads)
union all
select 'dim_time', 1440, null
