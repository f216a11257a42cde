"""Markdown reports. Each returns its table rows, and writes its file to ``out`` or to a new shared folder."""
