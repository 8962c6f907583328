"""Structured Streaming jobs over arriving pedigree documents."""
