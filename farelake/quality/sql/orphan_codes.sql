select column_name, code, count(*) as row_count, min(tpep_pickup_datetime) as first_pickup,
    max(tpep_pickup_datetime) as last_pickup, sum(total_amount)::decimal(20, 2) as revenue
from staged_trips unpivot (code for column_name in (vendor_id, payment_type, rate_code_id))
anti join (
    select 'vendor_id' as column_name, vendor_id as code from vendor_codes
    union all select 'payment_type', payment_type_id from payment_codes
    union all select 'rate_code_id', rate_code_id from rate_codes) using (column_name, code)
group by all
