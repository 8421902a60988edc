select source_file, unnest(typed), len(lost)::int as lost_values from typed_raw
