-- Every delivered line with its header's names, typed in the order of the declared fields.
select *,
-- include typed_fields
from (
    select * exclude (f), len(f) as width,
        list_transform(declared, lambda name: f[list_position(names, name)]) as f
    from (
        select *, (select list(column_name)[2:] from (describe raw_trips)) as declared,
            arg_min(list_transform(f, lambda x: coalesce(lower(trim(x, ' ')), '')), line_no)
                over (partition by delivery, file_name) as names
        from file_lines))
