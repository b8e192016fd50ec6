"""The classification of hearings, from the source tables to the labelled report."""
