"""Operators for preparing language-model training text at corpus scale.

Every operator takes DataFrames and returns a DataFrame; ``queries`` holds one
thin job per operator over the landed ``documents``, ``pages``, ``benchmark``,
``labels`` and ``conversations`` tables.
"""
