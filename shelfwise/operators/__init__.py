"""Table operators: cleaning, marts, quality checks, features, split, metrics and model."""
