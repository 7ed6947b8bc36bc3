"""Composed jobs: rebuild the clean table, load the star, collect and backfill."""
