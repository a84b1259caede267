WITH changes AS (
    SELECT *, 'added' AS change_kind FROM (FROM edited_terms EXCEPT FROM terms)
    UNION ALL
    SELECT *, 'removed' FROM (FROM terms EXCEPT FROM edited_terms)
),
outcomes AS (
    SELECT strain, strain IN (FROM unmatched) AS unmatched_before,
           NOT EXISTS (FROM edited_terms WHERE contains(strain, master_strain)) AS unmatched_after
    FROM all_keys
)
SELECT master_strain, change_kind, count(strain) AS n_keys,
       count(strain) FILTER (if(change_kind = 'added', unmatched_before, unmatched_after))
           AS n_flipped
FROM changes LEFT JOIN outcomes ON contains(strain, master_strain)
GROUP BY master_strain, change_kind
