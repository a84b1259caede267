SELECT strain FROM all_keys ORDER BY strain
