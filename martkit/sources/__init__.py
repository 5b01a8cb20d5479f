"""Readers and writers for input tables, monthly files, file formats, catalogs and databases."""
