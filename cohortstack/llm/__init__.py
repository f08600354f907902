"""Operators for preparing text corpora: packing, filtering, de-duplication, extraction and search."""
