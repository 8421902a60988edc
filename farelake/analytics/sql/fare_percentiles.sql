select rate_code_id, is_rush_hour, n as trip_count,
    fares[(n * 25 + 99) // 100] as p25, fares[(n * 50 + 99) // 100] as p50,
    fares[(n * 75 + 99) // 100] as p75, fares[(n * 95 + 99) // 100] as p95,
    fares[(n * 99 + 99) // 100] as p99
from (
    select rate_code_id, is_rush_hour, count(*) as n, list_sort(list(fare_amount)) as fares
    from valid_trips group by all)
