WITH RECURSIVE pointers AS (
    SELECT master_strain, min(nullif(alias_of, '')) AS target
    FROM entries
    WHERE master_strain <> ''
    GROUP BY master_strain
),
ended AS (
    SELECT master_strain, if(target IS NULL, 'resolved', 'dangling') AS outcome,
           if(target IS NULL, master_strain, NULL) AS canonical_term,
           if(target IS NULL, 0, NULL) AS n_hops
    FROM pointers
    WHERE target IS NULL OR target NOT IN (FROM terms)
    UNION ALL
    SELECT p.master_strain, outcome, canonical_term, n_hops + 1
    FROM pointers p JOIN ended e ON p.target = e.master_strain
)
SELECT master_strain, coalesce(outcome, 'cycle') AS outcome, canonical_term, n_hops
FROM terms LEFT JOIN ended USING (master_strain)
