"""Models of baseline behaviour, trained on run history and processed files."""
