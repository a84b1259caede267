WITH RECURSIVE links AS (
    SELECT e.master_strain AS a, t.master_strain AS b
    FROM entries e
    JOIN terms t ON e.alias_of = t.master_strain
        OR (length(t.master_strain) >= 5 AND contains(e.master_strain, t.master_strain))
    WHERE e.master_strain <> ''
),
reached AS (
    SELECT master_strain, master_strain AS member FROM terms
    UNION
    SELECT master_strain, b
    FROM reached JOIN (SELECT a, b FROM links UNION SELECT b, a FROM links) ON a = member
)
SELECT master_strain, first(member ORDER BY length(member), member) AS family_term,
       count(*) AS family_size
FROM reached
GROUP BY master_strain
