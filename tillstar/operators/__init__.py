"""Reusable DataFrame operators that are independent of the retail data model."""
