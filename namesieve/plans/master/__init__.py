"""Jobs that validate and edit the master list and analyse its structure."""
