"""Output sinks. Every sink is idempotent, so batches can be safely replayed."""
