"""Scheduled jobs that keep the bronze, silver and gold tables up to date."""
