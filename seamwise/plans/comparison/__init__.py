"""Named queries and SQL equivalents for comparing terms across datasets."""
