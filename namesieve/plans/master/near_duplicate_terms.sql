SELECT a.master_strain AS term_a, b.master_strain AS term_b,
       levenshtein(a.master_strain, b.master_strain)::INT AS n_edits
FROM terms a JOIN terms b ON a.master_strain < b.master_strain
WHERE length(term_a) >= 8 AND length(term_b) >= 8 AND n_edits <= 2
