select delivery,
    case when sum(malformed_rows) > 0 then 'malformed'
        when bool_or(is_faulty) then 'cast_loss' else 'published' end as status,
    if(status = 'malformed', null, sum(lost_values))::bigint as lost_values,
    if(status = 'published', sum(row_count), null)::bigint as row_count,
    if(status = 'published', sum(total_amount), null)::decimal(20, 2) as sum_total_amount,
    if(status = 'published', sum(trip_distance), null)::decimal(20, 2) as sum_trip_distance,
    if(status = 'published', sum(fare_amount), null)::decimal(20, 2) as sum_fare_amount
from file_totals
group by delivery
