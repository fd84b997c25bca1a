"""Graph analytics on artist and listener relationships derived from listening history."""
