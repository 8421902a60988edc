with tiles as (
    select tiles_per_degree, floor(pickup_longitude * tiles_per_degree)::int as tile_x,
        floor(pickup_latitude * tiles_per_degree)::int as tile_y, count(*) as trip_count,
        coalesce(sum(total_amount), 0)::decimal(20, 2) as revenue
    from (select *, unnest([10, 100, 1000]) as tiles_per_degree from valid_trips)
    group by all)
select tile.* exclude (near_x), sum(near.trip_count)::bigint as nearby_count
from (select *, tile_x + unnest([-1, 0, 1]) as near_x from tiles) as tile
join tiles as near on near.tiles_per_degree = tile.tiles_per_degree and near.tile_x = near_x
    and abs(near.tile_y - tile.tile_y) <= 1
group by all
