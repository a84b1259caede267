WITH RECURSIVE
pointers AS (
    SELECT master_strain, min(nullif(alias_of, '')) AS target
    FROM entries
    WHERE master_strain <> ''
    GROUP BY master_strain
),
canonical AS (
    SELECT master_strain, master_strain AS canonical_term FROM pointers WHERE target IS NULL
    UNION ALL
    SELECT pointers.master_strain, canonical_term
    FROM pointers JOIN canonical ON target = canonical.master_strain
)
SELECT DISTINCT strain, coalesce(canonical_term, master_strain, '') AS master_strain
FROM all_keys LEFT JOIN matches USING (strain) LEFT JOIN canonical USING (master_strain)
