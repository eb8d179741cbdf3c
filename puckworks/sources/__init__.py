"""Readers and writers: raw exports, lookup lists, player JSON, CSV files and the table store."""
