"""State stores backed by incremental tables that persist across runs and micro-batches."""
