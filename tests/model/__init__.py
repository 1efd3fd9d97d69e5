"""Brute-force reference implementations of the queries in pure Python, evaluated row by row with exact arithmetic.

They share no code with the library. Each takes the raw tables as lists of dicts and returns a list of dicts.
"""
