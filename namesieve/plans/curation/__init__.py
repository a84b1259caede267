"""Jobs that prepare data for curator review and apply the resulting verdicts."""
