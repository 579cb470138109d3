"""Query plans: reports, summaries, scorecards and the jobs that run them."""
