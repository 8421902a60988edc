select count(*) as row_count,
    coalesce(sum(total_amount), 0)::decimal(20, 2) as sum_total_amount,
    coalesce(sum(trip_distance), 0)::decimal(20, 2) as sum_trip_distance,
    coalesce(sum(fare_amount), 0)::decimal(20, 2) as sum_fare_amount
from staged_trips
