SELECT name AS strain, regexp_replace(name, '[^A-Za-z0-9]', '', 'g') AS alnum FROM all_names
