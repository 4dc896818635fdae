"""Multi-step jobs: building the project, comparing targets and populating a dev target."""
