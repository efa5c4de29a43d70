"""Report jobs: each reads named tables from a folder and runs one analysis."""
