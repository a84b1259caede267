WITH checked AS (
    SELECT master_strain,
           CASE WHEN master_strain IS NULL THEN 'null_term'
                WHEN master_strain = '' THEN 'empty_term'
                WHEN regexp_matches(master_strain, '[^a-z0-9]') THEN 'unmatchable'
                WHEN count(*) > 1 THEN 'repeated' END AS problem,
           count(*) AS n_rows,
           CASE WHEN regexp_matches(master_strain, '[^a-z0-9]')
                THEN nullif(regexp_replace(lower(master_strain), '[^a-z0-9]', '', 'g'), '')
           END AS suggested_term
    FROM entries
    GROUP BY master_strain
)
SELECT *, coalesce(suggested_term IN (FROM terms), false) AS already_listed
FROM checked
WHERE problem IS NOT NULL
