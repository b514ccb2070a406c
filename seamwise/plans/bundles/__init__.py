"""Named queries and SQL equivalents for bundles (working directories of manifests and exports)."""
