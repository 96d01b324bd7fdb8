"""Readers for the raw tables and for the documents stored in them."""
