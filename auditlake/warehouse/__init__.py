"""Warehouse tables, views and maintenance jobs."""
