"""Match quality audits and entity resolution for joining plays to the song catalogue."""
