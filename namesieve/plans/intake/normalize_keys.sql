SELECT strain, row_number() OVER (ORDER BY strain) - 1 AS sort_pos FROM all_keys
