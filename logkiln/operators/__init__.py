"""DataFrame -> DataFrame operators over parsed log tables."""
