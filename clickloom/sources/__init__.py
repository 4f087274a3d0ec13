"""Readers for the source exports, and readers and writers for warehouse tables."""
