"""Load monitoring: metrics and alerts derived from the run log and the stored facts."""
