"""Text tokenization and training sequence packing."""
