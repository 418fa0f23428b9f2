"""Structured Streaming versions of the ingest jobs and a live fleet monitor."""

__all__ = [
           ]
