with states(state_no, last_load) as (values (1, 0), (2, 2147483647)),
staged as (select * from states join all_loads on load_no <= last_load),
facts as (select * from states join valid_loads on load_no <= last_load),
sizes as (
    select state_no, unnest(['dim_vendor', 'dim_payment_type', 'dim_rate_code', 'stg_trips',
            'keyed_trips', 'dim_date', 'dim_time', 'fact_trips']) as relation_name,
        unnest([(select count(*) from vendor_codes), (select count(*) from payment_codes),
            (select count(*) from rate_codes), count(load_no), count(load_no),
            coalesce(max(greatest(tpep_pickup_datetime, tpep_dropoff_datetime))::date
                - min(least(tpep_pickup_datetime, tpep_dropoff_datetime))::date + 1, 0),
            1440, count(*) filter (failed_rules = '')]) as row_count
    from states left join staged using (state_no)
    group by state_no),
covered as (
    select state_no, unnest(['stg_trips', 'keyed_trips']) as relation_name, load_no, total_amount
    from staged
    union all
    select state_no,
        unnest(['dim_payment_type', 'dim_rate_code', 'dim_date', 'dim_time', 'fact_trips']),
        load_no, total_amount
    from facts
    union all
    select state_no, 'dim_vendor', load_no, total_amount
    from facts join vendor_codes using (vendor_id))
select state_no, relation_name, row_count, count(load_no) as trip_count,
    coalesce(sum(total_amount), 0)::decimal(20, 2) as revenue
from sizes left join covered using (state_no, relation_name)
group by all
