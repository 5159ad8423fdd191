"""Data quality jobs for source records and the warehouse."""
