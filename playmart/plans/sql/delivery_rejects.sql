SELECT bronze_id, if(passes_gate, 'type', 'gate') AS stage, bad_columns, source_file, ingested_at
FROM judged WHERE bad_columns <> ''
