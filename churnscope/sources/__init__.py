"""Readers and writers: typed account tables, raw activity documents, CSV export."""
