"""Metrics computed from warehouse tables for dashboards and analysts."""
