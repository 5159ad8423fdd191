"""Jobs that change or repair the stored chat table."""
