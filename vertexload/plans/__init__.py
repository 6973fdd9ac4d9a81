"""Multi-step jobs with side effects: the graph catalog, loads, refreshes,
restartable replays, setup, audits and delivery."""
