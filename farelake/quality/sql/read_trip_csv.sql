select delivery, file_name, f[1] as vendorid, f[2] as tpep_pickup_datetime,
    f[3] as tpep_dropoff_datetime, f[4] as passenger_count, f[5] as trip_distance,
    f[6] as pickup_longitude, f[7] as pickup_latitude, f[8] as ratecodeid,
    f[9] as store_and_fwd_flag, f[10] as dropoff_longitude, f[11] as dropoff_latitude,
    f[12] as payment_type, f[13] as fare_amount, f[14] as extra, f[15] as mta_tax,
    f[16] as tip_amount, f[17] as tolls_amount, f[18] as improvement_surcharge,
    f[19] as total_amount
from file_lines
where is_data and header_ok
qualify bool_and(len(f) = 19) over (partition by delivery, file_name)
