"""Text tokenization, token counting and token storage."""
