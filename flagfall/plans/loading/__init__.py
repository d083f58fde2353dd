"""Loads that keep stored tables current: refreshes, monthly loads, corrections and zone updates."""
