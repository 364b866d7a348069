"""Standalone views of each step in the report and profiling jobs, for debugging unexpected values.

Each view reads only the tables its step needs and returns the step's input alongside its output.
"""
