"""Text preprocessing operators for LLM training. The rest of the package is independent of them."""
