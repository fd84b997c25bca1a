"""Listening analytics: chart, audience, session and usage reports."""
