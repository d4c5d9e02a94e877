"""Descriptions of what to compute: windows, feature plans, job settings and the feature dictionary."""
