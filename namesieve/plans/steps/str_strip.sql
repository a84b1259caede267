SELECT name AS strain,
       regexp_replace(name, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')
           AS stripped
FROM all_names
