"""Operators for preparing text corpora: filtering, de-duplication, tokenising, packing, search."""
