"""Structured Streaming jobs. Each stores its checkpoint in the warehouse and resumes from it."""
