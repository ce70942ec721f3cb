"""Preparing text for language-model training: cleaning, deduplication, tagging and encoding."""
