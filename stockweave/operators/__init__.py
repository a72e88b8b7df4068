"""DataFrame -> DataFrame operators over the stored tables and the landed responses."""
