"""PII detection and redaction using strict regex patterns, plus a trained character-level tagger for what they miss."""
