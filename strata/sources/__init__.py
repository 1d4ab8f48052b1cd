"""Readers and decoders for the raw inputs the jobs consume."""
