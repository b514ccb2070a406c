"""Named queries and SQL equivalents for targets, covariates and weekly patterns."""
