select pickup_date, day_of_week as pickup_day_of_week, hour_of_day as pickup_hour,
    is_rush_hour as pickup_is_rush_hour, dropoff::date as dropoff_date,
    isodow(dropoff)::smallint as dropoff_day_of_week, hour(dropoff)::smallint as dropoff_hour,
    hour(dropoff) in (7, 8, 9, 16, 17, 18, 19) as dropoff_is_rush_hour,
    vendor_name, payment_name, rate_name, trip_distance, total_amount
from valid_trips
left join vendor_codes using (vendor_id)
join payment_codes on payment_type = payment_type_id
join rate_codes using (rate_code_id)
