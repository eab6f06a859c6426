"""Plain-text extraction from web pages."""
