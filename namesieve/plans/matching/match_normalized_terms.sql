WITH normalized AS (
    SELECT DISTINCT regexp_replace(lower(master_strain), '[^a-z0-9]', '', 'g') AS term FROM terms
)
SELECT strain, coalesce(term, '') AS master_strain
FROM all_keys LEFT JOIN normalized ON term <> '' AND contains(strain, term)
