"""Structured Streaming jobs that update the warehouse as new input arrives."""
