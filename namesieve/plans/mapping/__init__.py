"""Jobs that build, extend, repair and audit the stored key-to-term mapping."""
