"""Entity definitions, replica readers and lake table storage."""
