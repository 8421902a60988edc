-- Every record received, with the names of the cleaning rules that it fails.
select *, concat_ws(',',
    case when (trip_distance > 0 and trip_distance < 100) is not true then 'distance' end,
    case when (fare_amount > 0) is not true then 'fare' end,
    case when (passenger_count > 0) is not true then 'passengers' end,
    case when (pickup_longitude between -74.3 and -73.7
        and dropoff_longitude between -74.3 and -73.7
        and pickup_latitude between 40.5 and 40.9
        and dropoff_latitude between 40.5 and 40.9) is not true then 'coordinates' end,
    case when (tpep_dropoff_datetime > tpep_pickup_datetime) is not true then 'time_order' end,
    case when (rate_code_id in (select rate_code_id from rate_codes)) is not true
        then 'rate_code' end,
    case when (payment_type in (select payment_type_id from payment_codes)) is not true
        then 'payment_type' end) as failed_rules,
    row(*columns(* exclude (load_no))) as record,
    row(vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, pickup_longitude, pickup_latitude)
        as trip,
    vendor_id is not null and tpep_pickup_datetime is not null
        and tpep_dropoff_datetime is not null and pickup_longitude is not null
        and pickup_latitude is not null as is_keyed
from (select 0 as load_no, * from staged_trips union all by name select * from trip_loads)
