"""Column-level building blocks: strict parsing, timezone-independent time arithmetic, statistics and aggregates."""
