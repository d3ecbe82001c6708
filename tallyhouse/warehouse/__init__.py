"""Build, validate and incrementally load the star schema."""
