"""Traffic analytics over the history: aircraft counts over time, fleets and emergencies."""
