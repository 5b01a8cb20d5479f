"""Taxi mart pipelines: monthly files to one bronze and three gold tables, with quality checks."""
