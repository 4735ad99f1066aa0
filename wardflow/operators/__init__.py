"""Domain-agnostic distributed operators. All return exact results, even on skewed keys."""
