"""Metrics for court dashboards and operational runbooks."""
