"""Readers for the landed tables and the file-level views built from them."""
