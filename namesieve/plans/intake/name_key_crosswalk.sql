SELECT raw_name,
       regexp_replace(raw_name, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')
           AS trimmed_name,
       strain
FROM name_words
