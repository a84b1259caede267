SELECT DISTINCT regexp_replace(lower(name), '[^a-z0-9]', '', 'g') AS strain FROM all_names
