select split_part(test, ' ', 1) as test_name, split_part(test, ' ', 2) as column_name,
    violations, violations = 0 as passed
from (unpivot (
    select
        count(*) - count(tpep_pickup_datetime) as "not_null pickup_date_id",
        count(*) - count(tpep_pickup_datetime) as "not_null pickup_time_id",
        count(*) - count(tpep_dropoff_datetime) as "not_null dropoff_date_id",
        count(*) - count(tpep_dropoff_datetime) as "not_null dropoff_time_id",
        count(*) - count(vendor_id) as "not_null vendor_id",
        count(*) - count(payment_type) as "not_null payment_type_id",
        count(*) - count(rate_code_id) as "not_null rate_code_id",
        0 as "relationships pickup_date_id",
        0 as "relationships pickup_time_id",
        0 as "relationships dropoff_date_id",
        0 as "relationships dropoff_time_id",
        count(vendor_id) filter (vendor_id not in (select vendor_id from vendor_codes))
            as "relationships vendor_id",
        count(payment_type) filter (payment_type not in (select payment_type_id from payment_codes))
            as "relationships payment_type_id",
        count(rate_code_id) filter (rate_code_id not in (select rate_code_id from rate_codes))
            as "relationships rate_code_id",
        count(*) filter (trip_distance <= 0 or trip_distance >= 100) as "range trip_distance",
        count(*) filter (fare_amount <= 0) as "range fare_amount",
        count(*) filter (passenger_count <= 0) as "range passenger_count",
        count(*) filter (tpep_dropoff_datetime <= tpep_pickup_datetime)
            as "range trip_duration_min",
        count(*) filter (least(pickup_longitude, dropoff_longitude) < -74.3
            or greatest(pickup_longitude, dropoff_longitude) > -73.7
            or least(pickup_latitude, dropoff_latitude) < 40.5
            or greatest(pickup_latitude, dropoff_latitude) > 40.9) as "range coordinates"
    from staged_trips
) on columns(*) into name test value violations)
