"""Readers for files, responses and web content, and table writers."""
