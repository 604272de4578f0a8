"""Statistical models of audit results. State that scales with the input stays distributed in DataFrames."""
