"""Structured Streaming jobs: apply daily drops as they are delivered and keep KPIs current."""
