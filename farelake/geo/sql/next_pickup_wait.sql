select cell_x, cell_y, count(*) as dropoffs, count(*) filter (wait <= 3600) as matched_dropoffs,
    avg(wait) filter (wait <= 3600) as avg_wait_seconds
from (
    select ended.dropoff_x as cell_x, ended.dropoff_y as cell_y,
        date_diff('second', ended.dropoff, started.pickup) as wait
    from valid_trips as ended
    asof left join valid_trips as started on started.pickup_x = ended.dropoff_x
        and started.pickup_y = ended.dropoff_y and ended.dropoff < started.pickup)
group by all
