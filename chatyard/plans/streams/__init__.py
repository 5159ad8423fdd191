"""Jobs that replay the extracts through a streaming query, with a mid-stream restart."""
