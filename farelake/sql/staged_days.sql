select unnest(generate_series(min(day), max(day), interval 1 day))::date as full_date
from (select unnest([tpep_pickup_datetime, tpep_dropoff_datetime])::date as day from staged_trips)
