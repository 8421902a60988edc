select 'revenue_by_hour' as report, count(distinct hour_of_day) as report_rows,
    count(*) as trips_covered
from valid_trips
union all
select 'trend_by_weekday', count(distinct day_of_week), count(*) from valid_trips
union all
select 'payment_distribution', count(distinct payment_name), count(*)
from valid_trips join payment_codes on payment_type = payment_type_id
union all
select 'tip_by_vendor', count(distinct vendor_name), count(*)
from valid_trips join vendor_codes using (vendor_id)
union all
select 'rush_hour_impact', count(distinct is_rush_hour), count(*)
from valid_trips where seconds < 180 * 60
