"""Preparation of training text: scoring, deduplication, tokenizing, packing and archiving."""
