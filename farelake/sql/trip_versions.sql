select vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, pickup_longitude, pickup_latitude,
    (row_number() over by_load)::int as version_no, total_amount, tip_amount, payment_type,
    load_no as from_load, lead(load_no) over by_load as to_load
from (
    select * from (
        select *, row(total_amount, tip_amount, payment_type) as state
        from all_loads
        where is_keyed
        qualify row_number() over (partition by trip, load_no order by
            total_amount desc nulls last, tip_amount desc nulls last,
            payment_type desc nulls last) = 1)
    qualify lag(state) over (partition by trip order by load_no) is distinct from state)
window by_load as (partition by trip order by load_no)
