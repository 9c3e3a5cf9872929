"""Readers for declared tables and atomic writers for job output."""
