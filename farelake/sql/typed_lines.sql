select *,
-- include typed_fields
from file_lines
where is_data
