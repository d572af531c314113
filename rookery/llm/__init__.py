"""Text corpus and embedding preparation for LLM training. The game warehouse does not depend on this package."""
