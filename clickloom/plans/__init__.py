"""Warehouse orchestration: full builds, daily runs, restarts and backfills."""
