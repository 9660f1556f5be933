"""DataFrame -> DataFrame operators over order documents and channel records."""
