select *, count(distinct (row_count, sum_total_amount, sum_trip_distance, sum_fare_amount))
    over (partition by delivery) = 1 as agrees
from (
    select delivery, load_path, sum(row_count * kept)::bigint as row_count,
        sum(total_amount * kept)::decimal(20, 2) as sum_total_amount,
        sum(trip_distance * kept)::decimal(20, 2) as sum_trip_distance,
        sum(fare_amount * kept)::decimal(20, 2) as sum_fare_amount
    from (
        select *, 'direct' as load_path, (is_reached and not is_faulty)::int as kept
        from file_totals
        union all
        select *, 'parquet', (not bool_or(is_faulty) over (partition by delivery))::int
        from file_totals)
    group by delivery, load_path)
