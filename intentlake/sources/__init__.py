"""Readers for the raw shop tables and their cleaning rules."""
