"""Parse JSON from the landing table into typed tables and their two shared dimensions.

Tables are declared in ``catalog`` and all use the same transformation in ``records`` and the same job in ``job``.
"""
