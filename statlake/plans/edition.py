"""Cutoffs for the current report edition. Jobs receive cutoffs as parameters and never read the system clock."""

from datetime import date

AS_OF = date(2026, 7, 15)
SCHOOL_YEAR = "2022-2023"
FIRST_SCHOOL_YEAR = "2009-2010"
FEATURED_PROVINCE = "VALDORIA"
