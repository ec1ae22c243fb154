"""Composed jobs: the event feature table, model jobs, profiles and the forecast job."""
