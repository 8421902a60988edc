select refresh_no,
    unnest(['trips_wide', 'revenue_by_hour', 'trend_by_weekday', 'payment_distribution',
        'tip_by_vendor', 'rush_hour_impact']) as export_name,
    unnest(['trips_wide', 'revenue_by_hour', 'trend_by_weekday', 'payment_distribution',
        'tip_by_vendor', 'rush_hour_impact']) as export_path,
    unnest([count(load_no), count(distinct hour_of_day), count(distinct day_of_week),
        count(distinct payment_name), count(distinct vendor_name),
        count(distinct is_rush_hour) filter (seconds < 180 * 60)]) as row_count,
    unnest([count(load_no), count(load_no), count(load_no), count(load_no), count(vendor_name),
        count(load_no) filter (seconds < 180 * 60)]) as trips_covered
from (values (1), (2)) as refreshes(refresh_no)
left join valid_loads on (load_no > 0) = (refresh_no = 2)
left join payment_codes on payment_type = payment_type_id
left join vendor_codes using (vendor_id)
group by refresh_no
