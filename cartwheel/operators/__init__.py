"""Set-based building blocks: surrogate ids, merges, versioning, checks."""
