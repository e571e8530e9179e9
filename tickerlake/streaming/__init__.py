"""Structured Streaming jobs over the provider response stores."""
