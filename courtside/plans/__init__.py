"""Composed jobs: reports that write tables, and ready-to-run jobs over a data folder."""
