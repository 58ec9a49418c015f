"""DataFrame -> DataFrame operators over the typed response table."""
