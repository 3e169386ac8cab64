"""Plant data sources, message serialization and transports."""
