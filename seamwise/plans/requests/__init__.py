"""Named queries for download planning, with their reference SQL."""
