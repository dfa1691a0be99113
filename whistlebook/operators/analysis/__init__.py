"""Detailed analyses of incidents, referees and identities beyond what the warehouse provides."""
