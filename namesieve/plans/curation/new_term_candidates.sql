WITH starts AS (SELECT strain, words, unnest(range(1, len(words) + 1)) AS place FROM name_words),
uses AS (
    SELECT DISTINCT strain, array_to_string(words[place:place + more], '') AS candidate
    FROM starts, range(3) AS lengths(more)
)
SELECT candidate, count(*) AS n_keys, count(u.strain) AS n_unmatched_keys
FROM uses LEFT JOIN unmatched u ON u.strain = uses.strain
WHERE length(candidate) >= 6
GROUP BY candidate
HAVING n_unmatched_keys >= 3 AND 5 * n_unmatched_keys >= 4 * n_keys
