"""Data profiling for the exports: column statistics, column relationships and drift."""
