SELECT name AS strain FROM all_names
