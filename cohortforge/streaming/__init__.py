"""Incremental versions of the extract, lab normalization and admission cohort.

Each job reads a source table as a stream of arriving files and keeps its
progress in a checkpoint folder, so a stopped job resumes without losing or
repeating rows.
"""
