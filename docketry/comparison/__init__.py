"""Rule version comparisons and impact analysis of open questions about the current rules."""
