"""Column expressions over names, keys and the terms found in them."""
