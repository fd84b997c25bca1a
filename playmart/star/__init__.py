"""The star schema: matching plays to songs, building the five tables and loading them."""
