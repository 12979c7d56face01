"""Multi-step batch jobs. Each writes its tables under one output directory and is safe to rerun."""
