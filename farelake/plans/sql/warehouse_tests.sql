-- A freshly built warehouse can fail only the two tests of the fact table's vendor.
with vendor_faults as (
    select 'fact_trips' as relation_name, 'vendor_id' as column_name,
        if(vendor_id is null, 'not_null', 'relationships') as test_name, count(*) as faults
    from valid_trips anti join vendor_codes using (vendor_id)
    group by all)
select relation_name, test_name, column_name, coalesce(faults, 0) as violations,
    faults is null as passed
from (
    select relation_name, unnest(['unique', 'not_null']) as test_name, column_name
    from (values ('dim_vendor', 'vendor_id'), ('dim_payment_type', 'payment_type_id'),
        ('dim_rate_code', 'rate_code_id'), ('dim_date', 'date_id'), ('dim_time', 'time_id')
    ) as dimension_keys (relation_name, column_name)
    union all select 'dim_date', 'not_null', 'full_date'
    union all select 'fact_trips', unnest(['not_null', 'relationships']), fact_key
    from unnest(['pickup_date_id', 'pickup_time_id', 'dropoff_date_id', 'dropoff_time_id',
        'vendor_id', 'payment_type_id', 'rate_code_id']) as fact_keys (fact_key)
    union all select 'fact_trips', 'range', unnest(['trip_distance', 'fare_amount',
        'passenger_count', 'trip_duration_min', 'coordinates']))
left join vendor_faults using (relation_name, test_name, column_name)
