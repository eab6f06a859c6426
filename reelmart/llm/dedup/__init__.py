"""Removal of near-duplicate documents and of passages repeated across documents."""
