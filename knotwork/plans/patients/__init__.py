"""Patient care analyses: treatment similarity within a cohort and recommendations based on it."""
