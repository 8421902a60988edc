with asked as (select *, row_number() over () as trip_no from valid_loads where load_no > 0),
nearest as (
    select trip_no, known.fare_amount as fare,
        list_sum(list_transform([
            524 * (asked.pickup_longitude - known.pickup_longitude),
            691 * (asked.pickup_latitude - known.pickup_latitude),
            524 * (asked.dropoff_longitude - known.dropoff_longitude),
            691 * (asked.dropoff_latitude - known.dropoff_latitude)
        ], lambda gap: (gap::double * 1e7)::hugeint * (gap::double * 1e7)::hugeint)) as squared
    from asked join valid_trips as known on true
    qualify row_number() over (partition by trip_no order by squared, fare) <= 10)
select load_no, tpep_pickup_datetime, pickup_longitude, pickup_latitude, dropoff_longitude,
    dropoff_latitude, fare_amount, quoted_fare, farthest_miles
from asked left join (
    select trip_no, list(fare order by fare)[(count(*) + 1) // 2] as quoted_fare,
        sqrt(max(squared)) / 1e8 as farthest_miles
    from nearest
    group by trip_no) using (trip_no)
