with deliveries as (
    select delivery, not bool_or(is_faulty) as is_loaded, sum(row_count)::bigint as delivered
    from file_totals group by delivery),
days as (
    select delivery, strftime(tpep_pickup_datetime, '%Y%m%d')::int as day
    from (select delivery, unnest(typed) from typed_lines)
    join deliveries using (delivery)
    join rate_codes using (rate_code_id)
    join payment_codes on payment_type = payment_type_id
    where is_loaded and tpep_pickup_datetime < tpep_dropoff_datetime
        and trip_distance between 0.01 and 99.99 and fare_amount >= 0.01 and passenger_count >= 1
        and abs(pickup_longitude + 74) <= 0.3 and abs(dropoff_longitude + 74) <= 0.3
        and abs(pickup_latitude - 40.7) <= 0.2 and abs(dropoff_latitude - 40.7) <= 0.2),
appended as (
    select delivery, count(*) as added, max(day) as last_day
    from days
    where day > (select coalesce(max(day), 0) from days as earlier
        where earlier.delivery < days.delivery)
    group by delivery)
select delivery, if(is_loaded, 'loaded', 'refused') as status, coalesce(added, 0) as appended_rows,
    coalesce(last_value(if(is_loaded, delivered, null) ignore nulls) over so_far, 0)
        as staging_rows,
    coalesce(sum(added) over so_far, 0)::bigint as fact_rows,
    coalesce(max(last_day) over so_far, 0) as mark
from deliveries left join appended using (delivery)
window so_far as (order by delivery)
