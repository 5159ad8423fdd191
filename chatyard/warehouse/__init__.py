"""Warehouse tables and the jobs that load and repair them."""
