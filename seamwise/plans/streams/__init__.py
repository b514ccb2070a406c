"""Named queries on tables maintained by streaming jobs, with their reference SQL."""
