"""Baseline models for hearings and loads. Each trains before a cutoff and scores later data."""
