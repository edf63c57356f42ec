"""Operators that prepare a text corpus for language-model training.

Nothing else in the library imports this package. Every operator first selects its configured input
columns, so extra columns cannot cause name collisions.
"""
