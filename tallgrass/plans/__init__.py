"""The catalog's jobs and queries, composed from sources, functions and operators."""
