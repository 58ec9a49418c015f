"""Incremental jobs: results kept current while export rows or files arrive."""
