"""Readers for the raw feeds and the table store of the silver and gold layers."""
