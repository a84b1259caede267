WITH candidates AS (
    -- One edit leaves one half of the term as it is.
    SELECT strain, master_strain, unnest(range(length(strain))) AS start
    FROM all_keys
    JOIN terms ON contains(strain, left(master_strain, length(master_strain) // 2))
        OR contains(strain, right(master_strain, length(master_strain) // 2))
    WHERE regexp_full_match(master_strain, '[a-z0-9]{8,}') AND NOT contains(strain, master_strain)
)
SELECT DISTINCT strain, master_strain
FROM (SELECT *, length(master_strain) + unnest([-1, 0, 1]) AS width FROM candidates)
WHERE levenshtein(substr(strain, start + 1, width), master_strain) = 1
