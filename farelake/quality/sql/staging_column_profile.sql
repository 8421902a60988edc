select column_name, count(*) - count(value) as null_count,
    count(*) filter (value = 0) as zero_count, count(*) filter (value < 0) as negative_count,
    count(distinct value) as distinct_count, min(value) as min_value, max(value) as max_value,
    avg(value) as mean_value, stddev_samp(value) as stddev_value
from (select columns(lambda c: c not similar to '.*(datetime|flag)')::decimal(28, 7)
    from staged_trips)
unpivot include nulls (value for column_name in (columns(*)))
group by column_name
