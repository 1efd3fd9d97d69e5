"""The school history star schema (two dimensions and an enrolment fact table) and the school reports."""
