"""Jobs that load responses into the warehouse by append, overwrite or merge."""
