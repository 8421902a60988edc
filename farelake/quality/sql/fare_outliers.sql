select vendor_id, tpep_pickup_datetime, rate_code_id, trip_distance, fare_amount, median_fare,
    (quantile_disc(abs(fare_amount - median_fare), 0.5)
        over (partition by rate_code_id, floor(trip_distance)))::decimal(10, 2) as median_deviation
from (
    select *, quantile_disc(fare_amount, 0.5)
        over (partition by rate_code_id, floor(trip_distance)) as median_fare
    from valid_trips)
qualify abs(fare_amount - median_fare) > 6 * greatest(median_deviation, 0.5)
