"""The text operators use the session of the other tests."""
