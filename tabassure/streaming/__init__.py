"""Structured Streaming jobs: tables read as streams, results kept current."""
