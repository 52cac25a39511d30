"""Output sinks. No sink overwrites or deletes output from an earlier run."""
