WITH votes AS (
    SELECT strain, master_strain, sum(if(accepted, 1, -1)) AS balance
    FROM verdicts SEMI JOIN terms USING (master_strain)
    GROUP BY ALL
    HAVING balance <> 0
),
kept AS (
    SELECT strain, master_strain, 'review' AS basis FROM votes WHERE balance > 0
    UNION ALL
    SELECT strain, master_strain, 'match' FROM matches ANTI JOIN votes USING (strain, master_strain)
)
SELECT strain, coalesce(master_strain, '') AS master_strain, coalesce(basis, 'none') AS basis
FROM all_keys LEFT JOIN kept USING (strain)
