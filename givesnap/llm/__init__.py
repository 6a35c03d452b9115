"""Operators that prepare text, vector and conversation tables for training language models."""
