"""DataFrame -> DataFrame operators over flattened events."""
