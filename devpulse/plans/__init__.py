"""Plans: the analyst questions, lake reports, the ingest pipeline and the jobs that run them."""
