"""End-to-end jobs: the user, zone and recommendation marts, the daily
refresh that writes them, and the resumable snapshot backfill."""
