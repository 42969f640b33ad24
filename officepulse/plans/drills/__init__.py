"""Recovery drills: interrupt and restart a resumable job to verify that a deployment recovers."""
