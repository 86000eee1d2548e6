"""Multi-step jobs: warehouse setup, batch loads and replays, the dashboard build."""
