"""Execution patterns shared by operators, designed to avoid concentrating data in one key, group or task."""
