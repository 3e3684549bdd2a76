"""End-to-end queries and jobs: each takes a session and a table folder."""
