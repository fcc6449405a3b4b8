"""DataFrame -> DataFrame operators over bars, landing rows and the derived tables."""
