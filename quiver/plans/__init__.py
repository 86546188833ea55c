"""Complete batch jobs: read a lines table, quarantine bad lines, write every stage."""
