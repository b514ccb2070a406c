"""Named queries and SQL equivalents for downloaded files."""
