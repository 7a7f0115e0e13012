"""Processing monthly drops as their files land."""
