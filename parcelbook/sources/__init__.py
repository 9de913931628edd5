"""Inputs: landed feed tables, the paged remote API, relational databases."""
