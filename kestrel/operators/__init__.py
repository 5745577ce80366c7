"""Reusable relational and graph operators built from DataFrame operations."""
