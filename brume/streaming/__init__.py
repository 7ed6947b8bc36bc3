"""Structured Streaming jobs: fold landed documents into the star; land responses."""
