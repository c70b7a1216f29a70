"""DataFrame plans of the four jobs: card profiles and fraud scoring, song charts,
listener targeting and post-author classification."""
