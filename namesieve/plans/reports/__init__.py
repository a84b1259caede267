"""Reports on listings, products and shops, built from match results."""
