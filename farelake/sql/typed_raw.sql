select *,
-- include typed_fields
from (select source_file, [*columns(* exclude (source_file))] as f from raw_trips)
