"""Operators for fetched pages and match lists: embedded JSON, work lists, manifests and page history."""
