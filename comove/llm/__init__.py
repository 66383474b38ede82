"""Operators that prepare text for training: packing, scoring, tokenising, de-duplication and sharding."""
