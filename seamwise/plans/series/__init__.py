"""Named queries on stitched and calibrated series, with their reference SQL."""
