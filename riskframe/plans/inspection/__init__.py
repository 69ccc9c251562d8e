"""Jobs that profile the raw tables before downstream processing."""
