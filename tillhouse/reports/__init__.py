"""Sales reports: trends, baskets, products, markets, staff, and sketch-based estimates."""
