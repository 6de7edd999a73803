"""Readers and writers for tables, uploaded files, logged requests, model bundles and reports."""
