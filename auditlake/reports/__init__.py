"""Reports on the audit records of a single environment."""
