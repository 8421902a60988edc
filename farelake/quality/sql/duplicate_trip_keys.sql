select strftime(pickup, '%Y%m%d')::int as pickup_date_id,
    (hour(pickup) * 60 + minute(pickup))::int as pickup_time_id,
    vendor_id, pickup_longitude, pickup_latitude, total_amount,
    count(*) as row_count, count(distinct record) as distinct_rows
from valid_trips
group by all
having count(*) > 1
