"""Training data screening for quality, licenses, toxicity and benchmark contamination."""
