"""Reusable DataFrame operators. They take column names as arguments and know
nothing about trips."""
