"""Models trained on call records."""
