"""Readers for the raw sheet tables and for exported workbooks."""
