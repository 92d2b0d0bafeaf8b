"""Readers for the warehouse tables and landed files."""
