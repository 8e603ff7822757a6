"""Readers for files, directories, stored tables and relational databases."""
