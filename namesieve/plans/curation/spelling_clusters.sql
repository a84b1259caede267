WITH RECURSIVE members AS (SELECT strain FROM unmatched WHERE length(strain) >= 8),
links AS (
    -- One edit leaves the first or the last four characters as they are.
    SELECT x.strain AS a, y.strain AS b
    FROM members x JOIN members y ON left(x.strain, 4) = left(y.strain, 4)
    WHERE levenshtein(a, b) = 1
    UNION
    SELECT x.strain AS a, y.strain AS b
    FROM members x JOIN members y ON right(x.strain, 4) = right(y.strain, 4)
    WHERE levenshtein(a, b) = 1
),
reached AS (
    SELECT strain, strain AS member FROM members
    UNION
    SELECT strain, b FROM reached JOIN links ON a = member
)
SELECT strain, min(member) AS cluster_key, count(*) AS cluster_size FROM reached GROUP BY strain
