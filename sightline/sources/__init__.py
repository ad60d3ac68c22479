"""Readers and writers for files, versioned tables, websites and the weather service."""
