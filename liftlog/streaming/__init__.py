"""Structured Streaming loads of landed workout pages."""
