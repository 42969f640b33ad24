"""The joint record (daily activity per office across all channels) and its downstream jobs."""
