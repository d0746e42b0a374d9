"""Jobs that track each aircraft across polls."""
