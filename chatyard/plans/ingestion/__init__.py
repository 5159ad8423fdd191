"""Jobs that pull, land, validate and filter source data."""
