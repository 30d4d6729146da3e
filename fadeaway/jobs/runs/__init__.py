"""Jobs that build and publish runs, and report on stored runs."""
