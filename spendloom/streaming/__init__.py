"""Structured Streaming jobs: keeping monthly spend current and ingesting arriving statements."""
