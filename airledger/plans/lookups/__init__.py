"""Data extracts and user-facing lookup queries over the history."""
