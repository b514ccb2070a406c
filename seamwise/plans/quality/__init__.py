"""Named queries and SQL equivalents for seam and series quality."""
