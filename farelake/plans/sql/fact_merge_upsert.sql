-- A trip's last load decides alone: its best valid row stays, or nothing does.
select vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, pickup_longitude, pickup_latitude,
    load_no, total_amount, tip_amount, payment_type, passenger_count
from all_loads
where is_keyed
qualify failed_rules = '' and row_number() over (
    partition by trip order by load_no desc, failed_rules = '' desc, total_amount desc nulls last,
        tip_amount desc nulls last, payment_type desc, passenger_count desc) = 1
