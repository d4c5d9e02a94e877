"""Reports for pre-run input validation and feature selection."""
