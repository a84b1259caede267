SELECT EXISTS (FROM pending) AS has_work
