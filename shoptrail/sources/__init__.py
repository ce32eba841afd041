"""Schemas and batch and streaming readers for the input tables."""
