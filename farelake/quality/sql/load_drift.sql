with measured as (
    select load_no, measure, if(failed_rules = '', value, null) as value
    from all_loads unpivot include nulls (
        value for measure in (trip_distance, fare_amount, tip_amount, total_amount))),
means as (
    select load_no, measure, count(value) as n, avg(value) as mean from measured group by all),
pooled as (
    select compared.load_no, measure, value,
        count(*) filter (measured.load_no > 0) as own,
        count(*) filter (measured.load_no = 0) as baseline
    from means as compared join measured using (measure)
    where compared.load_no > 0 and measured.load_no in (0, compared.load_no) and value is not null
    group by all),
differences as (
    select load_no, measure,
        abs(sum(own) over so_far / nullif(sum(own) over pair, 0)
            - sum(baseline) over so_far / nullif(sum(baseline) over pair, 0)) as difference
    from pooled
    window pair as (partition by load_no, measure),
        so_far as (partition by load_no, measure order by value))
select load_no, measure, n as value_count, mean as load_mean,
    (select mean from means as base where base.load_no = 0 and base.measure = means.measure)
        as baseline_mean,
    ks_distance
from means
left join (select load_no, measure, max(difference) as ks_distance from differences group by all)
    using (load_no, measure)
where load_no > 0
