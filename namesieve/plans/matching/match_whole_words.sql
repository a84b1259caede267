WITH RECURSIVE placed AS (
    SELECT raw_name, unnest(words) AS word, unnest(range(len(words))) AS place FROM name_words
),
runs AS (
    SELECT raw_name, word AS master_strain, place AS first_word, 1 AS n_words FROM placed
    UNION ALL
    SELECT r.raw_name, master_strain || word, first_word, n_words + 1
    FROM runs r JOIN placed p ON p.raw_name = r.raw_name AND place = first_word + n_words
    WHERE length(master_strain) < (SELECT max(length(master_strain)) FROM terms)
)
SELECT raw_name, master_strain, min(first_word)::INT AS first_word,
       arg_min(n_words, first_word) AS n_words
FROM runs JOIN terms USING (master_strain)
GROUP BY raw_name, master_strain
