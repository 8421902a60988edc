select * exclude (load_no, record, trip, is_keyed)
from all_loads
where load_no = 0 and failed_rules <> ''
