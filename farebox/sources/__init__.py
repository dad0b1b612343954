"""Readers for raw tables, catalog documents and landed files; checksums; the landing manifest."""
