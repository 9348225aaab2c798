"""Column expressions shared by the jobs (text, JSON, HTML, clock, URL)."""
