"""Spatial analysis jobs: traffic density, traffic flows and aircraft proximity."""
