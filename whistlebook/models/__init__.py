"""Statistical models of referees, matches and commentary. Each is fitted on the full dataset using Spark."""
