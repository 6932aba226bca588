"""Incremental cleaning of workbooks as they arrive in a folder."""
