"""Customer snapshot processing and duplicate customer detection."""
