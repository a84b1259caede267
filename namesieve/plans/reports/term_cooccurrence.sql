WITH counted AS (SELECT *, count(*) OVER (PARTITION BY master_strain) AS term_keys FROM matches)
SELECT a.master_strain AS term_a, b.master_strain AS term_b, count(*) AS n_keys,
       count(*) * (SELECT count(*) FROM all_keys) / (a.term_keys * b.term_keys) AS lift
FROM counted a JOIN counted b ON a.strain = b.strain AND a.master_strain < b.master_strain
WHERE NOT contains(term_a, term_b) AND NOT contains(term_b, term_a)
GROUP BY term_a, term_b, a.term_keys, b.term_keys
