"""Data profiling and quality checks for the sources and the coverage of the cleaning rules."""
