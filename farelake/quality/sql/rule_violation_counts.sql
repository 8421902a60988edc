select rules[rule_no] as rule_name, rule_no::int as rule_no,
    count(*) filter (list_contains(failed, rules[rule_no])) as failed_rows,
    count(*) filter (failed = [rules[rule_no]]) as sole_rows,
    count(*) filter (failed[1] = rules[rule_no]) as first_rows,
    count(*) filter (not list_has_any(failed, rules[:rule_no])) as remaining_rows
from (
    select range as rule_no, ['distance', 'fare', 'passengers', 'coordinates', 'time_order',
        'rate_code', 'payment_type'] as rules
    from range(1, 8))
left join (select split(failed_rules, ',') as failed from all_loads where load_no = 0) on true
group by all
