"""Plans: jobs that read a data folder and compose operators into reports and pipeline runs."""
