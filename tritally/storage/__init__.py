"""Job storage: scratch tables for a single run, and committed tables that persist across runs."""
