"""Output sinks and their matching readers. All writes are idempotent."""
