"""Jobs that analyse visitors, their origins and their message content."""
