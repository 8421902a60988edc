select strftime(full_date, '%Y%m%d')::int as date_id, full_date,
    day(full_date)::smallint as day, month(full_date)::smallint as month,
    quarter(full_date)::smallint as quarter, year(full_date)::smallint as year,
    isodow(full_date)::smallint as day_of_week, rpad(dayname(full_date), 9, ' ') as day_name,
    isodow(full_date) > 5 as is_weekend
from staged_days
