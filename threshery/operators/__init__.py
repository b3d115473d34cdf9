"""Reusable DataFrame transformations, parameterised by column name and not tied to any table."""
