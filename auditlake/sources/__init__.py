"""Data sources: folders of Parquet tables, loader requests, the audit service and its JSON responses."""
