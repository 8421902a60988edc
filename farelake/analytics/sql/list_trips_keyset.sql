select * exclude (load_no, sort_key)
from (
    select *, [pickup_date_id, pickup_time_id, pickup_longitude, pickup_latitude,
        dropoff_longitude, dropoff_latitude] as sort_key
    from fact_rows where load_no = 0)
where sort_key > [20160131, 720, -74.05, 40.7, -74.0, 40.7]
qualify rank() over (order by sort_key) <= 500
order by sort_key
