"""Structured Streaming forms of request routing, open tracking and response tracking."""
