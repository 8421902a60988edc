select vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, pickup_longitude, pickup_latitude,
    abs(total_amount) as amount,
    count(*) filter (total_amount > 0) as charges,
    count(*) filter (total_amount < 0) as reversals,
    least(charges, reversals) as matched,
    sum(total_amount)::decimal(20, 2) as net_amount
from all_loads
where load_no = 0 and is_keyed
group by 1, 2, 3, 4, 5, 6
having reversals > 0
