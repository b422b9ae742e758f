"""Readers for data folders, delivered CSV and JSON files, and databases."""
