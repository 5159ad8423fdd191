"""Jobs that load pulls into the chat table."""
