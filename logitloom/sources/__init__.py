"""Readers and writers for typed tables, example text, model text and versioned tables.

This package never deletes or overwrites a file. Writes create a table, append to it or publish a new version.
"""
