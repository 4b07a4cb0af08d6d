"""Relational building blocks: interval merge, concept sets, window joins, onsets."""
