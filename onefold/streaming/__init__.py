"""Structured Streaming jobs that keep the warehouse up to date, applying each micro-batch exactly once."""
