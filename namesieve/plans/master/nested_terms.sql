WITH nestings AS (
    SELECT o.master_strain AS outer_term, i.master_strain AS inner_term
    FROM terms o JOIN terms i ON contains(o.master_strain, i.master_strain)
    WHERE o.master_strain <> i.master_strain
)
SELECT *, NOT EXISTS (
    FROM nestings above JOIN nestings below ON above.inner_term = below.outer_term
    WHERE above.outer_term = n.outer_term AND below.inner_term = n.inner_term
) AS is_direct
FROM nestings n
