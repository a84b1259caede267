WITH RECURSIVE placed AS (
    SELECT raw_name, strain, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM name_words
),
runs AS (
    SELECT raw_name, strain, '' AS earlier, word, place FROM placed
    UNION ALL
    SELECT r.raw_name, r.strain, r.earlier || r.word, p.word, p.place
    FROM runs r JOIN placed p ON p.raw_name = r.raw_name AND p.place = r.place + 1
    WHERE length(r.earlier || r.word) < (SELECT max(length(master_strain)) FROM terms)
)
SELECT DISTINCT raw_name, master_strain
FROM runs JOIN terms ON master_strain = word || earlier
WHERE NOT contains(strain, master_strain)
