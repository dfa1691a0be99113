"""Transform raw payloads into staging relations, dimensions, facts, marts and reports."""
