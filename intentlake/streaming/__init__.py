"""Structured Streaming jobs: each equals its batch form once all input is processed."""
