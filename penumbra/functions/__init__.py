"""Per-row building blocks: column expressions, and the arithmetic that runs inside tasks."""
