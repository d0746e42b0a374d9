"""Batch jobs, grouped by domain.

Each module contains DataFrame transformations and thin ``@query`` entry points that run them on a
directory of input tables.
"""
