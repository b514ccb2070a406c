"""Named queries and SQL equivalents for delivered readings."""
