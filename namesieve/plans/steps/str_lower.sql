SELECT name AS strain, lower(replace(name, chr(304), 'i' || chr(775))) AS lowered FROM all_names
