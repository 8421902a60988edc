select tpep_pickup_datetime::date as pickup_date,
    count(*) filter (was and stays) as kept_rows,
    count(*) filter (stays and not was) as readmitted_rows,
    count(*) filter (was and not stays) as withdrawn_rows,
    count(*) filter (not was and not stays) as still_rejected_rows,
    coalesce(sum(total_amount) filter (was), 0)::decimal(20, 2) as revenue_before,
    coalesce(sum(total_amount) filter (stays), 0)::decimal(20, 2) as revenue_after
from (
    select *, failed_rules = '' as was,
        ((was or failed_rules = 'rate_code' and rate_code_id = 99)
            and tpep_dropoff_datetime < tpep_pickup_datetime + interval 180 minute) is true as stays
    from all_loads
    where load_no = 0)
group by all
