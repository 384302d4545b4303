"""DataFrame-to-DataFrame operators of the four jobs: scoring, notification, tracking and analytics."""
