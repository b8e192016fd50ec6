"""Jobs that persist state between runs: loads, repairs and retention."""
